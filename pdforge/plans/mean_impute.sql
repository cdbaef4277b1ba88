-- Numeric columns with missing values replaced by column means (DuckDB).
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
FROM loan_months)
SELECT
  coalesce(id, avg(id) OVER ()) AS id,
  coalesce(time, avg(time) OVER ()) AS time,
  coalesce(orig_time, avg(orig_time) OVER ()) AS orig_time,
  coalesce(LTV_time, avg(LTV_time) OVER ()) AS LTV_time,
  coalesce(balance_time, avg(balance_time) OVER ()) AS balance_time,
  coalesce(interest_rate_time, avg(interest_rate_time) OVER ()) AS interest_rate_time,
  coalesce(hpi_time, avg(hpi_time) OVER ()) AS hpi_time,
  coalesce(gdp_time, avg(gdp_time) OVER ()) AS gdp_time,
  coalesce(uer_time, avg(uer_time) OVER ()) AS uer_time,
  coalesce(balance_orig_time, avg(balance_orig_time) OVER ()) AS balance_orig_time,
  coalesce(FICO_orig_time, avg(FICO_orig_time) OVER ()) AS FICO_orig_time,
  coalesce(LTV_orig_time, avg(LTV_orig_time) OVER ()) AS LTV_orig_time,
  coalesce(Interest_Rate_orig_time, avg(Interest_Rate_orig_time) OVER ()) AS Interest_Rate_orig_time,
  coalesce(hpi_orig_time, avg(hpi_orig_time) OVER ()) AS hpi_orig_time,
  coalesce(REtype_SF_orig_time, avg(REtype_SF_orig_time) OVER ()) AS REtype_SF_orig_time,
  coalesce(investor_orig_time, avg(investor_orig_time) OVER ()) AS investor_orig_time,
  coalesce(default_time, avg(default_time) OVER ()) AS default_time,
  coalesce(payoff_time, avg(payoff_time) OVER ()) AS payoff_time,
  coalesce(status_time, avg(status_time) OVER ()) AS status_time
FROM clean
