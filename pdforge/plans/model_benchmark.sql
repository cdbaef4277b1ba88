-- Model comparison: Gini, loan-level Gini, pseudo R2 and metrics at the Youden threshold (DuckDB).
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
          ORDER BY CAST(tp AS HUGEINT) * N - CAST(fp AS HUGEINT) * P DESC, threshold DESC) AS rk FROM roc WHERE P > 0 AND N > 0) WHERE rk = 1),
ll AS (SELECT model_name, count(*) AS n, sum(outcome * ln(pd + 1e-15) + (1 - outcome) * ln(1 - pd + 1e-15)) AS ll,
              avg(outcome) AS ybar FROM r GROUP BY model_name),
l0 AS (SELECT r.model_name, CASE WHEN ll.ybar > 0 AND ll.ybar < 1 THEN
              sum(r.outcome * ln(ll.ybar) + (1 - r.outcome) * ln(1 - ll.ybar)) END AS ll_null
       FROM r JOIN ll ON r.model_name = ll.model_name GROUP BY r.model_name, ll.ybar),
g AS (SELECT a.model_name, sum(CASE WHEN a.pd > b.pd THEN 1.0 WHEN a.pd = b.pd THEN 0.5 ELSE 0.0 END) / count(*) AS auc
  FROM r a JOIN r b ON a.model_name = b.model_name AND a.outcome = 1 AND b.outcome = 0 GROUP BY a.model_name),
l AS (SELECT model_name, id, max(outcome) AS outcome, max(pd) AS pd FROM r GROUP BY model_name, id),
gl AS (SELECT a.model_name, sum(CASE WHEN a.pd > b.pd THEN 1.0 WHEN a.pd = b.pd THEN 0.5 ELSE 0.0 END) / count(*) AS auc
  FROM l a JOIN l b ON a.model_name = b.model_name AND a.outcome = 1 AND b.outcome = 0 GROUP BY a.model_name),
both_ AS (SELECT model_name, max(outcome) = 1 AND min(outcome) = 0 AS ok FROM r GROUP BY model_name)
SELECT b.model_name,
  CASE WHEN b.ok THEN 2 * g.auc - 1 END AS gini, CASE WHEN b.ok THEN 2 * gl.auc - 1 END AS gini_by_id,
  CASE WHEN b.ok THEN 1 - ll.ll / l0.ll_null END AS pseudo_r2, CASE WHEN b.ok THEN best.threshold END AS threshold,
  CASE WHEN b.ok THEN best.tp / nullif(best.P, 0) END AS sensitivity,
  CASE WHEN b.ok THEN (best.N - best.fp) / nullif(best.N, 0) END AS specificity,
  CASE WHEN b.ok THEN (best.tp + best.N - best.fp) / (best.P + best.N) END AS accuracy,
  CASE WHEN b.ok THEN best.tp / nullif(best.tp + best.fp, 0) END AS precision
FROM both_ b LEFT JOIN g ON g.model_name = b.model_name LEFT JOIN gl ON gl.model_name = b.model_name
LEFT JOIN ll ON ll.model_name = b.model_name LEFT JOIN l0 ON l0.model_name = b.model_name
LEFT JOIN best ON best.model_name = b.model_name
