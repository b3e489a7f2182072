-- Repeated values of each declared key; rows with a NULL key column are ignored for that key.
SELECT 'borrowers' AS table_name, 'borrower_id' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT borrower_id, count(*) AS n FROM borrowers WHERE borrower_id IS NOT NULL GROUP BY borrower_id HAVING count(*) > 1)
UNION ALL
SELECT 'borrowers' AS table_name, 'borrower_code' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT borrower_code, count(*) AS n FROM borrowers WHERE borrower_code IS NOT NULL GROUP BY borrower_code HAVING count(*) > 1)
UNION ALL
SELECT 'loans' AS table_name, 'loan_id' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT loan_id, count(*) AS n FROM loans WHERE loan_id IS NOT NULL GROUP BY loan_id HAVING count(*) > 1)
UNION ALL
SELECT 'loans' AS table_name, 'loan_code' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT loan_code, count(*) AS n FROM loans WHERE loan_code IS NOT NULL GROUP BY loan_code HAVING count(*) > 1)
UNION ALL
SELECT 'predictions' AS table_name, 'pred_id' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT pred_id, count(*) AS n FROM predictions WHERE pred_id IS NOT NULL GROUP BY pred_id HAVING count(*) > 1)
UNION ALL
SELECT 'predictions' AS table_name, 'borrower_code' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT borrower_code, count(*) AS n FROM predictions WHERE borrower_code IS NOT NULL GROUP BY borrower_code HAVING count(*) > 1)
UNION ALL
SELECT 'ecl_history' AS table_name, 'ecl_id' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT ecl_id, count(*) AS n FROM ecl_history WHERE ecl_id IS NOT NULL GROUP BY ecl_id HAVING count(*) > 1)
UNION ALL
SELECT 'ecl_history' AS table_name, 'loan_id,calc_date' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT loan_id, calc_date, count(*) AS n FROM ecl_history WHERE loan_id IS NOT NULL AND calc_date IS NOT NULL GROUP BY loan_id, calc_date HAVING count(*) > 1)
UNION ALL
SELECT 'feature_iv' AS table_name, 'iv_id' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT iv_id, count(*) AS n FROM feature_iv WHERE iv_id IS NOT NULL GROUP BY iv_id HAVING count(*) > 1)
UNION ALL
SELECT 'feature_iv' AS table_name, 'feature_name' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT feature_name, count(*) AS n FROM feature_iv WHERE feature_name IS NOT NULL GROUP BY feature_name HAVING count(*) > 1)
UNION ALL
SELECT 'macro_credit' AS table_name, 'macro_id' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT macro_id, count(*) AS n FROM macro_credit WHERE macro_id IS NOT NULL GROUP BY macro_id HAVING count(*) > 1)
UNION ALL
SELECT 'macro_credit' AS table_name, 'record_date' AS key_columns, count(*) AS duplicate_keys, coalesce(sum(n), 0) AS duplicate_rows
FROM (SELECT record_date, count(*) AS n FROM macro_credit WHERE record_date IS NOT NULL GROUP BY record_date HAVING count(*) > 1)
