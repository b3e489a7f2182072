-- Stage transitions between the 2025-10-31 and 2025-11-30 snapshots as shares of each starting stage.
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id, calc_date ORDER BY created_at DESC, ecl_id DESC) AS rn FROM ecl_history WHERE loan_id IS NOT NULL AND calc_date = DATE '2025-10-31') WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id, calc_date ORDER BY created_at DESC, ecl_id DESC) AS rn FROM ecl_history WHERE loan_id IS NOT NULL AND calc_date = DATE '2025-11-30') WHERE rn = 1),
m AS (
    SELECT a.ifrs9_stage AS from_stage, b.ifrs9_stage AS to_stage, count(*) AS loans,
           sum(b.ecl_amount) - sum(a.ecl_amount) AS ecl_change
    FROM a JOIN b ON a.loan_id = b.loan_id GROUP BY 1, 2
)
SELECT from_stage, to_stage, loans, loans::DOUBLE / sum(loans) OVER (PARTITION BY from_stage) AS transition_rate, ecl_change
FROM m
