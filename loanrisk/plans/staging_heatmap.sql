-- Loans, live EAD and stored ECL of the latest snapshot by employment status and stage 1 to 3.
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY borrower_code ORDER BY pred_id DESC) AS rn FROM predictions) WHERE rn = 1
), snap AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, calc_date ORDER BY created_at DESC, ecl_id DESC) AS rn
        FROM ecl_history WHERE loan_id IS NOT NULL AND calc_date = (SELECT max(calc_date) FROM ecl_history)
    ) WHERE rn = 1
), o AS (
    SELECT b.employment_status AS segment, l.current_balance AS ead, e.ifrs9_stage, e.ecl_amount
    FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id
    LEFT JOIN p ON p.borrower_code = b.borrower_code
    LEFT JOIN snap e ON e.loan_id = l.loan_id
)
SELECT segment,
       count(*) FILTER (WHERE ifrs9_stage = 1) AS loans_stage_1,
       count(*) FILTER (WHERE ifrs9_stage = 2) AS loans_stage_2,
       count(*) FILTER (WHERE ifrs9_stage = 3) AS loans_stage_3,
       coalesce(sum(ead) FILTER (WHERE ifrs9_stage = 1), 0) AS ead_stage_1,
       coalesce(sum(ead) FILTER (WHERE ifrs9_stage = 2), 0) AS ead_stage_2,
       coalesce(sum(ead) FILTER (WHERE ifrs9_stage = 3), 0) AS ead_stage_3,
       coalesce(sum(ecl_amount) FILTER (WHERE ifrs9_stage = 1), 0) AS ecl_stage_1,
       coalesce(sum(ecl_amount) FILTER (WHERE ifrs9_stage = 2), 0) AS ecl_stage_2,
       coalesce(sum(ecl_amount) FILTER (WHERE ifrs9_stage = 3), 0) AS ecl_stage_3
FROM o GROUP BY segment
