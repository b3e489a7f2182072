-- Dated versions of every loan: stored rows and loadable delivered lines, one state per code and time.
WITH codes AS (SELECT DISTINCT borrower_code FROM borrowers),
rows AS (
    SELECT loan_code, created_at, current_balance, collateral_value, days_past_due, is_defaulted FROM loans
    UNION ALL
    SELECT loan_code, coalesce(created_at, TIMESTAMP '2025-12-31 00:00:00'), round(current_balance, 2)::DECIMAL(12,2),
           round(collateral_value, 2)::DECIMAL(12,2), coalesce(days_past_due, 0), coalesce(is_defaulted, 0)
    FROM loan_batch JOIN codes USING (borrower_code)
    WHERE origination_date IS NOT NULL AND loan_amount IS NOT NULL AND interest_rate_pct IS NOT NULL
      AND term_months IS NOT NULL AND collateral_value IS NOT NULL AND current_balance IS NOT NULL AND length(loan_code) <= 20
),
states AS (
    SELECT * FROM rows
    QUALIFY row_number() OVER (
        PARTITION BY loan_code, created_at
        ORDER BY current_balance DESC NULLS LAST, collateral_value DESC NULLS LAST, days_past_due DESC NULLS LAST,
                 is_defaulted DESC NULLS LAST) = 1
),
opened AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY loan_code ORDER BY created_at)
    QUALIFY row_number() OVER w = 1
         OR lag(current_balance) OVER w IS DISTINCT FROM current_balance OR lag(collateral_value) OVER w IS DISTINCT FROM collateral_value
         OR lag(days_past_due) OVER w IS DISTINCT FROM days_past_due OR lag(is_defaulted) OVER w IS DISTINCT FROM is_defaulted
)
SELECT loan_code, row_number() OVER w AS version, created_at AS valid_from, lead(created_at) OVER w AS valid_to,
       current_balance, collateral_value, days_past_due, is_defaulted
FROM opened
WINDOW w AS (PARTITION BY loan_code ORDER BY created_at)
