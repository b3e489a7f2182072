-- Exposure, worst delinquency and defaults per borrower id of the loan book.
WITH agg AS (
    SELECT borrower_id, count(*) AS loans, sum(loan_amount) AS total_amount, sum(current_balance) AS total_balance,
           max(days_past_due) AS max_days_past_due, count(*) FILTER (WHERE is_defaulted = 1) AS defaulted_loans
    FROM loans WHERE borrower_id IS NOT NULL GROUP BY borrower_id
)
SELECT a.borrower_id, b.borrower_code, b.credit_score_bureau, a.loans, a.total_amount, a.total_balance,
       a.max_days_past_due, a.defaulted_loans
FROM agg a LEFT JOIN borrowers b ON b.borrower_id = a.borrower_id
