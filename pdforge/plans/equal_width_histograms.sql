-- Equal-width histograms: 20 bins per numeric column, 100 for the credit score (DuckDB).
WITH clean AS (SELECT
  CAST(id AS DOUBLE) AS id,
  CAST(time AS DOUBLE) AS time,
  CAST(orig_time AS DOUBLE) AS orig_time,
  CASE WHEN isnan(LTV_time) THEN NULL ELSE LTV_time END AS LTV_time,
  CASE WHEN isnan(balance_time) THEN NULL ELSE balance_time END AS balance_time,
  CASE WHEN isnan(interest_rate_time) THEN NULL ELSE interest_rate_time END AS interest_rate_time,
  CASE WHEN isnan(hpi_time) THEN NULL ELSE hpi_time END AS hpi_time,
  CASE WHEN isnan(gdp_time) THEN NULL ELSE gdp_time END AS gdp_time,
  CASE WHEN isnan(uer_time) THEN NULL ELSE uer_time END AS uer_time,
  CASE WHEN isnan(balance_orig_time) THEN NULL ELSE balance_orig_time END AS balance_orig_time,
  CASE WHEN isnan(FICO_orig_time) THEN NULL ELSE FICO_orig_time END AS FICO_orig_time,
  CASE WHEN isnan(LTV_orig_time) THEN NULL ELSE LTV_orig_time END AS LTV_orig_time,
  CASE WHEN isnan(Interest_Rate_orig_time) THEN NULL ELSE Interest_Rate_orig_time END AS Interest_Rate_orig_time,
  CASE WHEN isnan(hpi_orig_time) THEN NULL ELSE hpi_orig_time END AS hpi_orig_time,
  CAST(REtype_SF_orig_time AS DOUBLE) AS REtype_SF_orig_time,
  CAST(investor_orig_time AS DOUBLE) AS investor_orig_time,
  CAST(default_time AS DOUBLE) AS default_time,
  CAST(payoff_time AS DOUBLE) AS payoff_time,
  CAST(status_time AS DOUBLE) AS status_time
FROM loan_months),
lv AS (SELECT column_name, value FROM (UNPIVOT clean ON COLUMNS(*) INTO NAME column_name VALUE value)),
rng AS (SELECT column_name, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
               CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi FROM lv GROUP BY column_name),
spec AS (SELECT column_name, 20 AS bins FROM (SELECT DISTINCT column_name FROM lv) UNION ALL SELECT 'FICO_orig_time', 100),
grid AS (SELECT r.column_name, s.bins, b.bin, r.lo + (b.bin - 1) * ((r.hi - r.lo) / s.bins) AS bin_left,
                r.lo + b.bin * ((r.hi - r.lo) / s.bins) AS bin_right
         FROM rng r JOIN spec s ON r.column_name = s.column_name
         JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 101)) b ON b.bin <= s.bins)
SELECT g.column_name, CAST(g.bins AS INTEGER) AS bins, g.bin, g.bin_left, g.bin_right,
       CAST(count(v.value) AS BIGINT) AS n
FROM grid g LEFT JOIN lv v ON v.column_name = g.column_name AND v.value >= g.bin_left
     AND (v.value < g.bin_right OR g.bin = g.bins) AND (v.value >= g.bin_left OR g.bin = 1)
GROUP BY g.column_name, g.bins, g.bin, g.bin_left, g.bin_right
