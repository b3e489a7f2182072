-- Ids for the delivery's new valid codes: largest stored id plus rank in code order.
WITH codes AS (SELECT DISTINCT borrower_code FROM borrowers),
valid AS (
    SELECT DISTINCT loan_code FROM loan_batch
    WHERE origination_date IS NOT NULL AND loan_amount IS NOT NULL AND interest_rate_pct IS NOT NULL
      AND term_months IS NOT NULL AND collateral_value IS NOT NULL AND current_balance IS NOT NULL
      AND length(loan_code) <= 20 AND borrower_code IN (SELECT borrower_code FROM codes)
      AND loan_code NOT IN (SELECT loan_code FROM loans)
)
SELECT loan_code, (SELECT max(loan_id) FROM loans) + row_number() OVER (ORDER BY loan_code) AS loan_id FROM valid
