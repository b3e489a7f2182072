-- Each delivered line with the smallest stored borrower_id of its exact code.
WITH codes AS (SELECT borrower_code, min(borrower_id) AS borrower_id FROM borrowers GROUP BY borrower_code)
SELECT b.loan_code, b.borrower_code, codes.borrower_id
FROM loan_batch b LEFT JOIN codes ON codes.borrower_code = b.borrower_code
