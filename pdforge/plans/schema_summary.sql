-- Column names, positions, Spark SQL types and table rows (DuckDB).
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
       CAST((SELECT count(*) FROM loan_months) AS BIGINT) AS n_rows
FROM information_schema.columns WHERE table_name = 'loan_months'
