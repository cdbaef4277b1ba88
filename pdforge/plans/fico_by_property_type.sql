-- Mean origination credit score per property-type flag (DuckDB).
SELECT REtype_SF_orig_time, CAST(count(f) AS BIGINT) AS n_fico, avg(f) AS mean_fico
FROM (SELECT REtype_SF_orig_time, CASE WHEN isnan(FICO_orig_time) THEN NULL ELSE FICO_orig_time END AS f FROM loan_months)
WHERE REtype_SF_orig_time IS NOT NULL GROUP BY REtype_SF_orig_time
