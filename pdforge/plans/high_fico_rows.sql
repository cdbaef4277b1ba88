-- Rows with origination credit score above 700 (DuckDB).
SELECT * FROM loan_months WHERE FICO_orig_time > 700 AND NOT isnan(FICO_orig_time)
