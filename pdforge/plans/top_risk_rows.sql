-- The 1,000 highest-PD records per model (DuckDB).
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM pd_backtest),
s AS (SELECT * FROM d WHERE pd IS NOT NULL AND NOT isnan(pd))
SELECT model_name, CAST(rk AS INTEGER) AS rank, obs_id, id, time, pd, outcome FROM (
  SELECT s.*, row_number() OVER (PARTITION BY model_name ORDER BY pd DESC, obs_id) AS rk FROM s) WHERE rk <= 1000
