-- Missing values per column and rows with any missing value (DuckDB).
WITH m AS (SELECT count(*) AS n_rows,
  count(*) FILTER (WHERE id IS NULL) AS "id",
  count(*) FILTER (WHERE time IS NULL) AS "time",
  count(*) FILTER (WHERE orig_time IS NULL) AS "orig_time",
  count(*) FILTER (WHERE LTV_time IS NULL OR isnan(LTV_time)) AS "LTV_time",
  count(*) FILTER (WHERE balance_time IS NULL OR isnan(balance_time)) AS "balance_time",
  count(*) FILTER (WHERE interest_rate_time IS NULL OR isnan(interest_rate_time)) AS "interest_rate_time",
  count(*) FILTER (WHERE hpi_time IS NULL OR isnan(hpi_time)) AS "hpi_time",
  count(*) FILTER (WHERE gdp_time IS NULL OR isnan(gdp_time)) AS "gdp_time",
  count(*) FILTER (WHERE uer_time IS NULL OR isnan(uer_time)) AS "uer_time",
  count(*) FILTER (WHERE balance_orig_time IS NULL OR isnan(balance_orig_time)) AS "balance_orig_time",
  count(*) FILTER (WHERE FICO_orig_time IS NULL OR isnan(FICO_orig_time)) AS "FICO_orig_time",
  count(*) FILTER (WHERE LTV_orig_time IS NULL OR isnan(LTV_orig_time)) AS "LTV_orig_time",
  count(*) FILTER (WHERE Interest_Rate_orig_time IS NULL OR isnan(Interest_Rate_orig_time)) AS "Interest_Rate_orig_time",
  count(*) FILTER (WHERE hpi_orig_time IS NULL OR isnan(hpi_orig_time)) AS "hpi_orig_time",
  count(*) FILTER (WHERE REtype_SF_orig_time IS NULL) AS "REtype_SF_orig_time",
  count(*) FILTER (WHERE investor_orig_time IS NULL) AS "investor_orig_time",
  count(*) FILTER (WHERE default_time IS NULL) AS "default_time",
  count(*) FILTER (WHERE payoff_time IS NULL) AS "payoff_time",
  count(*) FILTER (WHERE status_time IS NULL) AS "status_time",
  count(*) FILTER (WHERE sample IS NULL) AS "sample",
  count(*) FILTER (WHERE reported_at IS NULL) AS "reported_at",
  count(*) FILTER (WHERE id IS NULL OR time IS NULL OR orig_time IS NULL OR LTV_time IS NULL OR isnan(LTV_time) OR balance_time IS NULL OR isnan(balance_time) OR interest_rate_time IS NULL OR isnan(interest_rate_time) OR hpi_time IS NULL OR isnan(hpi_time) OR gdp_time IS NULL OR isnan(gdp_time) OR uer_time IS NULL OR isnan(uer_time) OR balance_orig_time IS NULL OR isnan(balance_orig_time) OR FICO_orig_time IS NULL OR isnan(FICO_orig_time) OR LTV_orig_time IS NULL OR isnan(LTV_orig_time) OR Interest_Rate_orig_time IS NULL OR isnan(Interest_Rate_orig_time) OR hpi_orig_time IS NULL OR isnan(hpi_orig_time) OR REtype_SF_orig_time IS NULL OR investor_orig_time IS NULL OR default_time IS NULL OR payoff_time IS NULL OR status_time IS NULL OR sample IS NULL OR reported_at IS NULL) AS "__any__"
FROM loan_months),
u AS (UNPIVOT (SELECT * EXCLUDE (n_rows) FROM m) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing, n_missing / (SELECT n_rows FROM m) AS share_missing FROM u
