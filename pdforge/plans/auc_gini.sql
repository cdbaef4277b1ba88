-- Exact AUC and Gini per model by brute-force pair comparison (DuckDB).
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM pd_backtest),
r AS (SELECT obs_id, model_name, id, time, pd, outcome FROM d
      WHERE pd IS NOT NULL AND NOT isnan(pd) AND outcome IS NOT NULL),
s AS (SELECT model_name, count(*) AS n, sum(outcome) AS n_events FROM r GROUP BY model_name),
p AS (SELECT a.model_name, sum(CASE WHEN a.pd > b.pd THEN 1.0 WHEN a.pd = b.pd THEN 0.5 ELSE 0.0 END) / count(*) AS auc
  FROM r a JOIN r b ON a.model_name = b.model_name AND a.outcome = 1 AND b.outcome = 0 GROUP BY a.model_name)
SELECT s.model_name, CAST(s.n AS BIGINT) AS n, CAST(s.n_events AS BIGINT) AS n_events, p.auc, 2 * p.auc - 1 AS gini
FROM s LEFT JOIN p ON s.model_name = p.model_name
