-- Child rows whose foreign key names no parent, and child rows with a NULL key.
SELECT 'loans.borrower_id' AS child, 'borrowers.borrower_id' AS parent,
       count(*) FILTER (WHERE borrower_id IS NOT NULL AND borrower_id NOT IN (SELECT borrower_id FROM borrowers)) AS orphan_rows,
       count(*) FILTER (WHERE borrower_id IS NULL) AS null_rows
FROM loans
UNION ALL
SELECT 'ecl_history.loan_id', 'loans.loan_id',
       count(*) FILTER (WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT loan_id FROM loans)),
       count(*) FILTER (WHERE loan_id IS NULL)
FROM ecl_history
