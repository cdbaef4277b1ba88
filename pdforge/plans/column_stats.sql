-- Count, mean, sample std, min and max per numeric column (DuckDB).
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
lv AS (SELECT column_name, value FROM (UNPIVOT clean ON COLUMNS(*) INTO NAME column_name VALUE value))
SELECT column_name, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max
FROM lv GROUP BY column_name
