-- 12-period default label of the public vintage 25/26 cohort (DuckDB).
WITH cur AS (
  SELECT id, time, orig_time, status_time, sample
  FROM (SELECT *, row_number() OVER (PARTITION BY id, time ORDER BY reported_at DESC) AS rn FROM loan_months) t
  WHERE rn = 1),
c AS (SELECT * FROM cur WHERE orig_time IN (25, 26) AND sample = 'public'),
e AS (SELECT id AS e_id, max(status_time) AS final_status, max(time) AS end_time FROM c GROUP BY id),
l AS (
  SELECT c.id, c.time, c.orig_time,
         CASE WHEN c.orig_time = 25 THEN 'train' ELSE 'test' END AS split,
         e.final_status, e.end_time,
         CASE WHEN e.final_status = 1 THEN (CASE WHEN e.end_time <= c.time + 12 THEN 1 ELSE 0 END)
              WHEN e.end_time >= c.time + 12 THEN 0 END AS target
  FROM c JOIN e ON c.id = e.e_id)
SELECT id, time, orig_time, split, final_status, end_time, CAST(target AS INTEGER) AS TARGET
FROM l WHERE target IS NOT NULL
