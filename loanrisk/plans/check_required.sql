-- NULLs in required columns and strings over their declared length, per stored table.
SELECT 'borrowers' AS table_name, 'borrower_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE borrower_id IS NULL) AS violations FROM borrowers
UNION ALL
SELECT 'borrowers' AS table_name, 'borrower_code' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE borrower_code IS NULL) AS violations FROM borrowers
UNION ALL
SELECT 'borrowers' AS table_name, 'age' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE age IS NULL) AS violations FROM borrowers
UNION ALL
SELECT 'borrowers' AS table_name, 'employment_status' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE employment_status IS NULL) AS violations FROM borrowers
UNION ALL
SELECT 'borrowers' AS table_name, 'annual_income' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE annual_income IS NULL) AS violations FROM borrowers
UNION ALL
SELECT 'borrowers' AS table_name, 'debt_to_income_ratio' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE debt_to_income_ratio IS NULL) AS violations FROM borrowers
UNION ALL
SELECT 'borrowers' AS table_name, 'credit_score_bureau' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE credit_score_bureau IS NULL) AS violations FROM borrowers
UNION ALL
SELECT 'borrowers', 'borrower_code', 'max_length', count(*) FILTER (WHERE length(borrower_code) > 20) FROM borrowers
UNION ALL
SELECT 'borrowers', 'employment_status', 'max_length', count(*) FILTER (WHERE length(employment_status) > 50) FROM borrowers
UNION ALL
SELECT 'loans' AS table_name, 'loan_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE loan_id IS NULL) AS violations FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'loan_code' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE loan_code IS NULL) AS violations FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'origination_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE origination_date IS NULL) AS violations FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'loan_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE loan_amount IS NULL) AS violations FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'interest_rate_pct' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE interest_rate_pct IS NULL) AS violations FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'term_months' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE term_months IS NULL) AS violations FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'collateral_value' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE collateral_value IS NULL) AS violations FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'current_balance' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE current_balance IS NULL) AS violations FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'days_past_due' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE days_past_due IS NULL) AS violations FROM loans
UNION ALL
SELECT 'loans' AS table_name, 'is_defaulted' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE is_defaulted IS NULL) AS violations FROM loans
UNION ALL
SELECT 'loans', 'loan_code', 'max_length', count(*) FILTER (WHERE length(loan_code) > 20) FROM loans
UNION ALL
SELECT 'predictions' AS table_name, 'pred_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE pred_id IS NULL) AS violations FROM predictions
UNION ALL
SELECT 'predictions' AS table_name, 'borrower_code' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE borrower_code IS NULL) AS violations FROM predictions
UNION ALL
SELECT 'predictions' AS table_name, 'pd_12m' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE pd_12m IS NULL) AS violations FROM predictions
UNION ALL
SELECT 'predictions' AS table_name, 'pd_lifetime' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE pd_lifetime IS NULL) AS violations FROM predictions
UNION ALL
SELECT 'predictions' AS table_name, 'scorecard_points' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE scorecard_points IS NULL) AS violations FROM predictions
UNION ALL
SELECT 'predictions' AS table_name, 'model_type' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE model_type IS NULL) AS violations FROM predictions
UNION ALL
SELECT 'predictions' AS table_name, 'calc_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE calc_date IS NULL) AS violations FROM predictions
UNION ALL
SELECT 'predictions', 'borrower_code', 'max_length', count(*) FILTER (WHERE length(borrower_code) > 20) FROM predictions
UNION ALL
SELECT 'predictions', 'model_type', 'max_length', count(*) FILTER (WHERE length(model_type) > 50) FROM predictions
UNION ALL
SELECT 'ecl_history' AS table_name, 'ecl_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ecl_id IS NULL) AS violations FROM ecl_history
UNION ALL
SELECT 'ecl_history' AS table_name, 'calc_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE calc_date IS NULL) AS violations FROM ecl_history
UNION ALL
SELECT 'ecl_history' AS table_name, 'ifrs9_stage' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ifrs9_stage IS NULL) AS violations FROM ecl_history
UNION ALL
SELECT 'ecl_history' AS table_name, 'pd_12m' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE pd_12m IS NULL) AS violations FROM ecl_history
UNION ALL
SELECT 'ecl_history' AS table_name, 'pd_lifetime' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE pd_lifetime IS NULL) AS violations FROM ecl_history
UNION ALL
SELECT 'ecl_history' AS table_name, 'lgd' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE lgd IS NULL) AS violations FROM ecl_history
UNION ALL
SELECT 'ecl_history' AS table_name, 'ead' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ead IS NULL) AS violations FROM ecl_history
UNION ALL
SELECT 'ecl_history' AS table_name, 'ecl_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ecl_amount IS NULL) AS violations FROM ecl_history
UNION ALL
SELECT 'feature_iv' AS table_name, 'iv_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE iv_id IS NULL) AS violations FROM feature_iv
UNION ALL
SELECT 'feature_iv' AS table_name, 'feature_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE feature_name IS NULL) AS violations FROM feature_iv
UNION ALL
SELECT 'feature_iv' AS table_name, 'information_value' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE information_value IS NULL) AS violations FROM feature_iv
UNION ALL
SELECT 'feature_iv' AS table_name, 'predictive_power' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE predictive_power IS NULL) AS violations FROM feature_iv
UNION ALL
SELECT 'feature_iv', 'feature_name', 'max_length', count(*) FILTER (WHERE length(feature_name) > 100) FROM feature_iv
UNION ALL
SELECT 'feature_iv', 'predictive_power', 'max_length', count(*) FILTER (WHERE length(predictive_power) > 50) FROM feature_iv
UNION ALL
SELECT 'macro_credit' AS table_name, 'macro_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE macro_id IS NULL) AS violations FROM macro_credit
UNION ALL
SELECT 'macro_credit' AS table_name, 'record_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE record_date IS NULL) AS violations FROM macro_credit
UNION ALL
SELECT 'macro_credit' AS table_name, 'gdp_growth_pct' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE gdp_growth_pct IS NULL) AS violations FROM macro_credit
UNION ALL
SELECT 'macro_credit' AS table_name, 'unemployment_rate_pct' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE unemployment_rate_pct IS NULL) AS violations FROM macro_credit
UNION ALL
SELECT 'macro_credit' AS table_name, 'ecb_refi_rate_pct' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE ecb_refi_rate_pct IS NULL) AS violations FROM macro_credit
