-- Somers' D per model over all rows and the 1,000 riskiest rows, by pair comparison (DuckDB).
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM pd_backtest),
r AS (SELECT obs_id, model_name, id, time, pd, outcome FROM d
      WHERE pd IS NOT NULL AND NOT isnan(pd) AND outcome IS NOT NULL),
top AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY model_name ORDER BY pd DESC, obs_id) AS rk FROM r) WHERE rk <= 1000),
scoped AS (SELECT 'all' AS scope, * FROM r UNION ALL SELECT 'top1000' AS scope, obs_id, model_name, id, time, pd, outcome FROM top),
s AS (SELECT model_name, scope, count(*) AS n FROM scoped GROUP BY model_name, scope),
p AS (SELECT a.model_name, a.scope, sum(CASE WHEN a.pd > b.pd THEN 1.0 WHEN a.pd < b.pd THEN -1.0 ELSE 0.0 END) / count(*) AS sd
      FROM scoped a JOIN scoped b ON a.model_name = b.model_name AND a.scope = b.scope AND a.outcome = 1 AND b.outcome = 0
      GROUP BY a.model_name, a.scope)
SELECT s.model_name, s.scope, CAST(s.n AS BIGINT) AS n, coalesce(p.sd, 0.0) AS somers_d
FROM s LEFT JOIN p ON s.model_name = p.model_name AND s.scope = p.scope
