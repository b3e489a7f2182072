-- Latest re-run per (loan_id, calc_date), ties to the highest ecl_id; rows without loan_id all kept.
SELECT ecl_id, loan_id, calc_date, ifrs9_stage, pd_12m, pd_lifetime, lgd, ead, ecl_amount, created_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, calc_date ORDER BY created_at DESC, ecl_id DESC) AS rn
    FROM ecl_history WHERE loan_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT ecl_id, loan_id, calc_date, ifrs9_stage, pd_12m, pd_lifetime, lgd, ead, ecl_amount, created_at
FROM ecl_history WHERE loan_id IS NULL
