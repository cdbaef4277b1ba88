-- Box-plot statistics with 1.5 IQR whiskers for eleven columns (DuckDB).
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
v AS (SELECT column_name AS g, value FROM lv WHERE column_name IN ('balance_time', 'LTV_orig_time', 'LTV_time', 'interest_rate_time', 'hpi_time', 'gdp_time', 'balance_orig_time', 'FICO_orig_time', 'Interest_Rate_orig_time', 'hpi_orig_time', 'uer_time')),
q AS (SELECT g, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY g),
wk AS (SELECT q.g, min(v.value) FILTER (WHERE v.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
              max(v.value) FILTER (WHERE v.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
       FROM q JOIN v ON q.g = v.g GROUP BY q.g),
o AS (SELECT wk.g, count(*) FILTER (WHERE v.value < wk.whisker_low OR v.value > wk.whisker_high) AS n_outliers
      FROM wk JOIN v ON wk.g = v.g GROUP BY wk.g)
SELECT q.g AS column_name, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr, wk.whisker_low, wk.whisker_high,
       CAST(o.n_outliers AS BIGINT) AS n_outliers FROM q JOIN wk ON q.g = wk.g JOIN o ON q.g = o.g
