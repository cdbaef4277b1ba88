-- Stored, distinct and repeated rows, and repeated loan-period keys (DuckDB).
SELECT CAST((SELECT count(*) FROM loan_months) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM loan_months)) AS BIGINT) AS n_distinct,
       CAST((SELECT count(*) FROM loan_months) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_months)) AS BIGINT) AS n_duplicates,
       CAST((SELECT count(*) FROM (SELECT id, time FROM loan_months GROUP BY id, time HAVING count(*) > 1)) AS BIGINT) AS n_repeated_keys
