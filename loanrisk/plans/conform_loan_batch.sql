-- Delivered lines cast to the stored loan types, with declared defaults.
SELECT loan_code, borrower_code, origination_date,
       try_cast(round(loan_amount, 2) AS DECIMAL(12,2)) AS loan_amount,
       try_cast(round(interest_rate_pct, 4) AS DECIMAL(6,4)) AS interest_rate_pct,
       term_months,
       try_cast(round(collateral_value, 2) AS DECIMAL(12,2)) AS collateral_value,
       try_cast(round(current_balance, 2) AS DECIMAL(12,2)) AS current_balance,
       coalesce(days_past_due, 0) AS days_past_due, coalesce(is_defaulted, 0) AS is_defaulted,
       coalesce(created_at, TIMESTAMP '2025-12-31 00:00:00') AS created_at
FROM loan_batch
