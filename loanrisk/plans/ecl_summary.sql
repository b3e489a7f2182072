-- Executive summary of the latest stored snapshot per stage.
WITH snap AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY loan_id, calc_date ORDER BY created_at DESC, ecl_id DESC) AS rn
        FROM ecl_history
        WHERE loan_id IS NOT NULL AND calc_date = (SELECT max(calc_date) FROM ecl_history)
    ) WHERE rn = 1
    UNION ALL
    SELECT *, 1 FROM ecl_history WHERE loan_id IS NULL AND calc_date = (SELECT max(calc_date) FROM ecl_history)
)
SELECT ifrs9_stage,
       CASE ifrs9_stage WHEN 1 THEN 'Stage 1 (Performing)' WHEN 2 THEN 'Stage 2 (SICR)'
                        WHEN 3 THEN 'Stage 3 (Defaulted)' END AS ifrs9_stage_name,
       count(*) AS loan_count, sum(ead) AS total_ead, sum(ecl_amount) AS total_ecl,
       round(avg(pd_12m), 6) AS avg_pd_12m, round(avg(lgd), 4) AS avg_lgd,
       CASE WHEN sum(ead) = 0 THEN NULL ELSE round(sum(ecl_amount)::DOUBLE / sum(ead)::DOUBLE * 100, 4) END AS coverage_ratio_pct
FROM snap
GROUP BY ifrs9_stage
ORDER BY ifrs9_stage NULLS LAST
