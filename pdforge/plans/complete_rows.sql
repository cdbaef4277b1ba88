-- Rows without any missing value (DuckDB).
SELECT * FROM loan_months WHERE id IS NOT NULL AND time IS NOT NULL AND orig_time IS NOT NULL AND LTV_time IS NOT NULL AND NOT isnan(LTV_time) AND balance_time IS NOT NULL AND NOT isnan(balance_time) AND interest_rate_time IS NOT NULL AND NOT isnan(interest_rate_time) AND hpi_time IS NOT NULL AND NOT isnan(hpi_time) AND gdp_time IS NOT NULL AND NOT isnan(gdp_time) AND uer_time IS NOT NULL AND NOT isnan(uer_time) AND balance_orig_time IS NOT NULL AND NOT isnan(balance_orig_time) AND FICO_orig_time IS NOT NULL AND NOT isnan(FICO_orig_time) AND LTV_orig_time IS NOT NULL AND NOT isnan(LTV_orig_time) AND Interest_Rate_orig_time IS NOT NULL AND NOT isnan(Interest_Rate_orig_time) AND hpi_orig_time IS NOT NULL AND NOT isnan(hpi_orig_time) AND REtype_SF_orig_time IS NOT NULL AND investor_orig_time IS NOT NULL AND default_time IS NOT NULL AND payoff_time IS NOT NULL AND status_time IS NOT NULL AND sample IS NOT NULL AND reported_at IS NOT NULL
