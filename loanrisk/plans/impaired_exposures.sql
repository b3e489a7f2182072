-- Stage 2 and 3 rows of the latest stored snapshot with loan, borrower and current points.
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
SELECT e.loan_id, l.loan_code, b.borrower_code, b.employment_status, e.ifrs9_stage, l.days_past_due,
       p.scorecard_points, e.ead, e.pd_12m, e.lgd, e.ecl_amount
FROM snap e
JOIN loans l ON e.loan_id = l.loan_id
JOIN borrowers b ON l.borrower_id = b.borrower_id
LEFT JOIN p ON p.borrower_code = b.borrower_code
WHERE e.ifrs9_stage > 1
