-- Loans of known borrowers whose exact code has no stored prediction.
SELECT l.loan_id, l.loan_code, l.borrower_id, b.borrower_code, l.current_balance
FROM loans l
JOIN borrowers b ON l.borrower_id = b.borrower_id
WHERE NOT EXISTS (SELECT 1 FROM predictions p WHERE p.borrower_code = b.borrower_code)
