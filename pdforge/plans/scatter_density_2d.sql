-- 50 x 50 binned counts of hpi_time against gdp_time (DuckDB).
WITH p AS (SELECT hpi_time AS x, gdp_time AS y FROM loan_months
           WHERE hpi_time IS NOT NULL AND NOT isnan(hpi_time) AND gdp_time IS NOT NULL AND NOT isnan(gdp_time)),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS xl,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS xh,
             CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS yl,
             CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS yh FROM p),
b AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 51)),
ex AS (SELECT b.k, r.xl + (b.k - 1) * ((r.xh - r.xl) / 50) AS l, r.xl + b.k * ((r.xh - r.xl) / 50) AS h FROM b, r),
ey AS (SELECT b.k, r.yl + (b.k - 1) * ((r.yh - r.yl) / 50) AS l, r.yl + b.k * ((r.yh - r.yl) / 50) AS h FROM b, r)
SELECT ex.k AS x_bin, ey.k AS y_bin, ex.l AS x_left, ey.l AS y_left, CAST(count(*) AS BIGINT) AS n
FROM p JOIN ex ON p.x >= ex.l AND (p.x < ex.h OR ex.k = 50) AND (p.x >= ex.l OR ex.k = 1)
       JOIN ey ON p.y >= ey.l AND (p.y < ey.h OR ey.k = 50)
GROUP BY ex.k, ey.k, ex.l, ey.l
