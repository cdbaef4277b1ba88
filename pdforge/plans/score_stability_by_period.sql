-- PSI of each model's PD per period against its first period (DuckDB).
WITH d AS (SELECT DISTINCT ON (obs_id) * FROM pd_backtest),
s AS (SELECT model_name, time, pd FROM d WHERE pd IS NOT NULL AND NOT isnan(pd)),
t0 AS (SELECT model_name, min(time) AS t0 FROM s GROUP BY model_name),
e AS (SELECT s.model_name, s.pd FROM s JOIN t0 ON s.model_name = t0.model_name AND s.time = t0.t0),
edges AS (SELECT model_name, list_sort(list_distinct(quantile_cont(pd, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS ed
          FROM e GROUP BY model_name),
m AS (SELECT model_name, ed, greatest(len(ed) - 1, 1) AS nb FROM edges),
eb AS (SELECT e.model_name, least(len(list_filter(m.ed, lambda x: x <= e.pd)), m.nb) AS bin FROM e JOIN m ON e.model_name = m.model_name
       WHERE e.pd >= m.ed[1] AND e.pd <= m.ed[len(m.ed)]),
a AS (SELECT s.model_name, s.time, s.pd FROM s JOIN t0 ON s.model_name = t0.model_name AND s.time > t0.t0),
ab AS (SELECT a.model_name, a.time, least(len(list_filter(m.ed, lambda x: x <= a.pd)), m.nb) AS bin FROM a JOIN m ON a.model_name = m.model_name
       WHERE a.pd >= m.ed[1] AND a.pd <= m.ed[len(m.ed)]),
periods AS (SELECT DISTINCT model_name, time FROM a),
grid AS (SELECT p.model_name, p.time, CAST(b.range AS INTEGER) AS bin FROM periods p JOIN m ON p.model_name = m.model_name
         JOIN range(1, 200) b ON b.range <= m.nb),
ec AS (SELECT model_name, bin, count(*) AS n FROM eb GROUP BY model_name, bin),
et AS (SELECT model_name, count(*) AS n FROM eb GROUP BY model_name),
ac AS (SELECT model_name, time, bin, count(*) AS n FROM ab GROUP BY model_name, time, bin),
atot AS (SELECT model_name, time, count(*) AS n FROM ab GROUP BY model_name, time),
sh AS (SELECT g.model_name, g.time, g.bin,
              CASE WHEN coalesce(ec.n, 0) = 0 THEN 1e-6 ELSE ec.n / et.n END AS es,
              CASE WHEN coalesce(ac.n, 0) = 0 THEN 1e-6 ELSE ac.n / atot.n END AS as_, coalesce(atot.n, 0) AS n_actual
       FROM grid g LEFT JOIN ec ON ec.model_name = g.model_name AND ec.bin = g.bin
       LEFT JOIN et ON et.model_name = g.model_name
       LEFT JOIN ac ON ac.model_name = g.model_name AND ac.time = g.time AND ac.bin = g.bin
       LEFT JOIN atot ON atot.model_name = g.model_name AND atot.time = g.time)
SELECT model_name, time, CAST(max(n_actual) AS BIGINT) AS n_actual, sum((as_ - es) * ln(as_ / es)) AS psi
FROM sh GROUP BY model_name, time
