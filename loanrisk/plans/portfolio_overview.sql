-- One wide row per loan of a known borrower, with current scores and the latest snapshot's provision.
WITH p AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY borrower_code ORDER BY pred_id DESC) AS rn
        FROM predictions
    ) WHERE rn = 1
), snap AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, calc_date ORDER BY created_at DESC, ecl_id DESC) AS rn
        FROM ecl_history
        WHERE loan_id IS NOT NULL AND calc_date = (SELECT max(calc_date) FROM ecl_history)
    ) WHERE rn = 1
)
SELECT l.loan_id, l.loan_code, b.borrower_code, b.age, b.employment_status, b.annual_income,
       b.debt_to_income_ratio, b.credit_score_bureau, l.loan_amount, l.interest_rate_pct, l.term_months,
       l.collateral_value, l.current_balance AS ead, l.days_past_due, l.is_defaulted,
       p.pd_12m, p.pd_lifetime, p.scorecard_points, e.ifrs9_stage, e.lgd, e.ecl_amount,
       CASE e.ifrs9_stage WHEN 1 THEN 'Stage 1 (Performing)' WHEN 2 THEN 'Stage 2 (SICR)'
                          WHEN 3 THEN 'Stage 3 (Defaulted)' END AS ifrs9_stage_name
FROM loans l
JOIN borrowers b ON l.borrower_id = b.borrower_id
LEFT JOIN p ON p.borrower_code = b.borrower_code
LEFT JOIN snap e ON e.loan_id = l.loan_id
