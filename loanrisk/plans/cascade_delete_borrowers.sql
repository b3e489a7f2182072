-- Rows per table before and after deleting borrower 1 with its loans and those loans' ECL rows.
SELECT 'borrowers' AS table_name, (SELECT count(*) FROM borrowers) AS rows_before,
       (SELECT count(*) FROM borrowers WHERE borrower_id <> 1) AS rows_after
UNION ALL
SELECT 'loans', (SELECT count(*) FROM loans),
       (SELECT count(*) FROM loans WHERE borrower_id IS NULL OR borrower_id <> 1)
UNION ALL
SELECT 'ecl_history', (SELECT count(*) FROM ecl_history),
       (SELECT count(*) FROM ecl_history WHERE loan_id IS NULL OR loan_id NOT IN (SELECT loan_id FROM loans WHERE borrower_id = 1))
UNION ALL
SELECT 'predictions', (SELECT count(*) FROM predictions), (SELECT count(*) FROM predictions)
