-- Cumulative defaults per vintage and loan age (DuckDB).
WITH cur AS (
  SELECT id, orig_time, time - orig_time AS age, status_time
  FROM (SELECT *, row_number() OVER (PARTITION BY id, time ORDER BY reported_at DESC) AS rn FROM loan_months) t
  WHERE rn = 1),
loans AS (SELECT orig_time, id, min(CASE WHEN status_time = 1 THEN age END) AS default_age FROM cur GROUP BY orig_time, id),
ages AS (SELECT orig_time, age, count(DISTINCT id) AS n_observed FROM cur GROUP BY orig_time, age)
SELECT a.orig_time, a.age, count(*) AS n_loans, any_value(a.n_observed) AS n_observed,
       count(CASE WHEN l.default_age = a.age THEN 1 END) AS n_new_defaults,
       count(CASE WHEN l.default_age <= a.age THEN 1 END) AS n_defaults,
       count(CASE WHEN l.default_age <= a.age THEN 1 END) / count(*) AS default_rate
FROM ages a JOIN loans l ON a.orig_time = l.orig_time GROUP BY a.orig_time, a.age
