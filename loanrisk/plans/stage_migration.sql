-- Loans in both snapshots (2025-10-31 and 2025-11-30) per stage transition, with EAD and ECL on each side.
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id, calc_date ORDER BY created_at DESC, ecl_id DESC) AS rn FROM ecl_history WHERE loan_id IS NOT NULL AND calc_date = DATE '2025-10-31') WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id, calc_date ORDER BY created_at DESC, ecl_id DESC) AS rn FROM ecl_history WHERE loan_id IS NOT NULL AND calc_date = DATE '2025-11-30') WHERE rn = 1)
SELECT a.ifrs9_stage AS from_stage, b.ifrs9_stage AS to_stage, count(*) AS loans,
       sum(a.ead) AS ead_from, sum(b.ead) AS ead_to, sum(a.ecl_amount) AS ecl_from, sum(b.ecl_amount) AS ecl_to
FROM a JOIN b ON a.loan_id = b.loan_id
GROUP BY 1, 2
