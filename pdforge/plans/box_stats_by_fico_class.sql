-- Box-plot statistics of origination LTV per credit-score class (DuckDB).
WITH v AS (SELECT CASE WHEN FICO_orig_time >= 750 AND NOT isnan(FICO_orig_time) THEN 'excellent'
                        WHEN FICO_orig_time >= 700 AND NOT isnan(FICO_orig_time) THEN 'good' ELSE 'poor' END AS g,
                   LTV_orig_time AS value FROM loan_months WHERE LTV_orig_time IS NOT NULL AND NOT isnan(LTV_orig_time)),
q AS (SELECT g, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY g),
wk AS (SELECT q.g, min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
              max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
       FROM q JOIN v ON q.g = v.g GROUP BY q.g),
o AS (SELECT wk.g, count(*) FILTER (WHERE v.value < wk.whisker_low OR v.value > wk.whisker_high) AS n_outliers
      FROM wk JOIN v ON wk.g = v.g GROUP BY wk.g)
SELECT q.g AS fico_class, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, wk.whisker_low, wk.whisker_high,
       CAST(o.n_outliers AS BIGINT) AS n_outliers FROM q JOIN wk ON q.g = wk.g JOIN o ON q.g = o.g
