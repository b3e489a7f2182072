-- One provisioning input row per scored loan; the prediction with the highest pred_id per exact code.
WITH p AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY borrower_code ORDER BY pred_id DESC) AS rn
        FROM predictions
    ) WHERE rn = 1
)
SELECT l.loan_id, l.loan_code, b.borrower_code, b.annual_income, b.credit_score_bureau,
       l.loan_amount, l.current_balance, l.collateral_value, l.days_past_due, l.is_defaulted,
       p.pd_12m, p.pd_lifetime, p.scorecard_points
FROM loans l
JOIN borrowers b ON l.borrower_id = b.borrower_id
JOIN p ON p.borrower_code = b.borrower_code
