-- Deployed scorecards per period, ranked by comparing every pair of outcomes (DuckDB).
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, time ORDER BY reported_at DESC) AS rn FROM loan_months) t
  WHERE rn = 1),
pub AS (SELECT *, max(status_time) OVER (PARTITION BY id) AS final_status, max(time) OVER (PARTITION BY id) AS end_time
        FROM cur WHERE sample = 'public'),
lab AS (
  SELECT *, CASE WHEN final_status = 1 THEN CAST(end_time <= time + 12 AS INT) WHEN end_time >= time + 12 THEN 0 END AS y
  FROM pub WHERE time + 12 <= (SELECT max(time) FROM cur)),
wide AS (SELECT id, time, y, LTV_time, balance_time, interest_rate_time, hpi_time, gdp_time, uer_time, balance_orig_time, FICO_orig_time,
    LTV_orig_time, Interest_Rate_orig_time, hpi_orig_time,
    CAST(REtype_SF_orig_time AS DOUBLE) AS REtype_SF_orig_time, CAST(investor_orig_time AS DOUBLE) AS investor_orig_time
  FROM lab WHERE y IS NOT NULL),
vals AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (x FOR variable IN (LTV_time, balance_time, interest_rate_time, hpi_time, gdp_time, uer_time, balance_orig_time, FICO_orig_time,
    LTV_orig_time, Interest_Rate_orig_time, hpi_orig_time, REtype_SF_orig_time, investor_orig_time))),
-- Where bins overlap, the first one holds the value.
parts AS (
  SELECT c.scorecard, v.id, v.time, v.y, any_value(c.estimate) * coalesce(arg_min(b.woe, b.bin_no), 0) AS part
  FROM vals v JOIN scorecard_coefs c ON c.term = v.variable
  LEFT JOIN scorecard_bins b ON b.scorecard = c.scorecard AND b.variable = v.variable
    AND CASE WHEN x IS NULL OR isnan(x) THEN b.missing_bin
             ELSE NOT b.missing_bin AND (b.lower_bound IS NULL OR x >= b.lower_bound) AND (b.upper_bound IS NULL OR x < b.upper_bound) END
  GROUP BY c.scorecard, v.id, v.time, v.y, v.variable),
woe AS (SELECT scorecard, id, time, y, sum(part) AS s FROM parts GROUP BY scorecard, id, time, y),
sc AS (SELECT w.*, w.s + coalesce(c.estimate, 0) AS score FROM woe w
       LEFT JOIN scorecard_coefs c ON c.scorecard = w.scorecard AND c.term = 'const'),
pairs AS (
  SELECT a.scorecard, a.time, avg(CASE WHEN round(a.score, 9) > round(b.score, 9) THEN 1.0
                                       WHEN round(a.score, 9) = round(b.score, 9) THEN 0.5 ELSE 0.0 END) AS auc
  FROM sc a JOIN sc b ON a.scorecard = b.scorecard AND a.time = b.time AND a.y = 1 AND b.y = 0 GROUP BY a.scorecard, a.time)
SELECT sc.scorecard, sc.time, count(*) AS n, CAST(sum(y) AS BIGINT) AS n_events, sum(y) / count(*) AS default_rate,
       avg(1 / (1 + exp(-score))) AS mean_pd, 2 * any_value(auc) - 1 AS gini
FROM sc LEFT JOIN pairs p ON p.scorecard = sc.scorecard AND p.time = sc.time GROUP BY sc.scorecard, sc.time
