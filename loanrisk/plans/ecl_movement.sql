-- Provision change between the 2025-10-31 and 2025-11-30 snapshots by movement type.
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id, calc_date ORDER BY created_at DESC, ecl_id DESC) AS rn FROM ecl_history WHERE loan_id IS NOT NULL AND calc_date = DATE '2025-10-31') WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id, calc_date ORDER BY created_at DESC, ecl_id DESC) AS rn FROM ecl_history WHERE loan_id IS NOT NULL AND calc_date = DATE '2025-11-30') WHERE rn = 1),
m AS (
    SELECT CASE WHEN a.loan_id IS NULL THEN 'new' WHEN b.loan_id IS NULL THEN 'derecognised'
                WHEN a.ifrs9_stage IS NOT DISTINCT FROM b.ifrs9_stage THEN 'same_stage' ELSE 'stage_change' END AS movement,
           a.ecl_amount AS ecl_a, b.ecl_amount AS ecl_b
    FROM a FULL OUTER JOIN b ON a.loan_id = b.loan_id
)
SELECT movement, count(*) AS loans, coalesce(sum(ecl_a), 0) AS ecl_from, coalesce(sum(ecl_b), 0) AS ecl_to
FROM m GROUP BY movement
