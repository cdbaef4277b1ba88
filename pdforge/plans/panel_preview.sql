-- First five rows in (id, time, reported_at) order (DuckDB).
SELECT * FROM loan_months ORDER BY id, time, reported_at LIMIT 5
