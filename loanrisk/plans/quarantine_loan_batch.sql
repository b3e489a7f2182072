-- Delivered lines that cannot be loaded, with the first rule each breaks.
WITH codes AS (SELECT DISTINCT borrower_code FROM borrowers),
c AS (
    SELECT b.*,
           CASE WHEN origination_date IS NULL OR loan_amount IS NULL OR interest_rate_pct IS NULL
                     OR term_months IS NULL OR collateral_value IS NULL OR current_balance IS NULL THEN 'missing_value'
                WHEN length(loan_code) > 20 THEN 'code_too_long'
                WHEN b.borrower_code IS NULL OR b.borrower_code NOT IN (SELECT borrower_code FROM codes) THEN 'unknown_borrower'
           END AS reason
    FROM loan_batch b
)
SELECT loan_code, borrower_code, created_at, reason FROM c WHERE reason IS NOT NULL
