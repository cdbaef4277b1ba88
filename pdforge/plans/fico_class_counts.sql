-- Rows per credit-score class (DuckDB).
SELECT fico_class, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT CASE WHEN FICO_orig_time >= 750 AND NOT isnan(FICO_orig_time) THEN 'excellent'
              WHEN FICO_orig_time >= 700 AND NOT isnan(FICO_orig_time) THEN 'good' ELSE 'poor' END AS fico_class
  FROM loan_months) GROUP BY fico_class
