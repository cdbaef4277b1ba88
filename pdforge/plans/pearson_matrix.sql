-- Pearson correlation of every ordered pair of numeric columns over pairwise complete rows (DuckDB).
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
rid AS (SELECT row_number() OVER () AS rid, * FROM clean),
lv AS (SELECT rid, column_name, value FROM (UNPIVOT rid ON COLUMNS(* EXCLUDE (rid)) INTO NAME column_name VALUE value)),
pairs AS (SELECT a.column_name AS x, b.column_name AS y, count(*) AS n, covar_pop(a.value, b.value) AS c,
                 var_pop(a.value) AS vx, var_pop(b.value) AS vy
          FROM lv a JOIN lv b ON a.rid = b.rid GROUP BY a.column_name, b.column_name),
cols AS (SELECT column_name FROM (VALUES ('id'), ('time'), ('orig_time'), ('LTV_time'), ('balance_time'), ('interest_rate_time'), ('hpi_time'), ('gdp_time'), ('uer_time'), ('balance_orig_time'), ('FICO_orig_time'), ('LTV_orig_time'), ('Interest_Rate_orig_time'), ('hpi_orig_time'), ('REtype_SF_orig_time'), ('investor_orig_time'), ('default_time'), ('payoff_time'), ('status_time')) t(column_name))
SELECT x.column_name AS x, y.column_name AS y, CAST(coalesce(p.n, 0) AS BIGINT) AS n_pairs,
       CASE WHEN p.n >= 2 AND p.vx > 0 AND p.vy > 0 THEN greatest(-1.0, least(1.0, p.c / sqrt(p.vx * p.vy))) END AS r
FROM cols x CROSS JOIN cols y LEFT JOIN pairs p ON p.x = x.column_name AND p.y = y.column_name
