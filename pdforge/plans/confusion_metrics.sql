-- Confusion counts and rates at the Youden threshold (DuckDB).
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM pd_backtest),
r AS (SELECT obs_id, model_name, id, time, pd, outcome FROM d
      WHERE pd IS NOT NULL AND NOT isnan(pd) AND outcome IS NOT NULL),
s AS (SELECT model_name, sum(outcome) AS P, count(*) - sum(outcome) AS N FROM r GROUP BY model_name),
t AS (SELECT DISTINCT model_name, pd AS threshold FROM r),
c AS (SELECT t.model_name, t.threshold, count(*) FILTER (WHERE r.outcome = 1) AS tp,
             count(*) FILTER (WHERE r.outcome = 0) AS fp
      FROM t JOIN r ON r.model_name = t.model_name AND r.pd >= t.threshold GROUP BY t.model_name, t.threshold),
roc AS (SELECT c.*, s.P, s.N, CASE WHEN s.P > 0 THEN c.tp / s.P END AS tpr, CASE WHEN s.N > 0 THEN c.fp / s.N END AS fpr
        FROM c JOIN s ON c.model_name = s.model_name),
best AS (SELECT * FROM (SELECT roc.*, row_number() OVER (PARTITION BY model_name
          ORDER BY CAST(tp AS HUGEINT) * N - CAST(fp AS HUGEINT) * P DESC, threshold DESC) AS rk FROM roc WHERE P > 0 AND N > 0) WHERE rk = 1)
SELECT model_name, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(N - fp AS BIGINT) AS tn,
       CAST(P - tp AS BIGINT) AS fn, tp / nullif(P, 0) AS sensitivity, (N - fp) / nullif(N, 0) AS specificity,
       (tp + N - fp) / (P + N) AS accuracy, tp / nullif(tp + fp, 0) AS precision FROM best
