-- IFRS 9 stage of every scored loan.
WITH p AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY borrower_code ORDER BY pred_id DESC) AS rn
        FROM predictions
    ) WHERE rn = 1
), i AS (
    SELECT l.loan_id, l.days_past_due, l.is_defaulted, p.pd_12m
    FROM loans l
    JOIN borrowers b ON l.borrower_id = b.borrower_id
    JOIN p ON p.borrower_code = b.borrower_code
), s AS (
    SELECT *,
           CASE WHEN is_defaulted = 1 OR days_past_due >= 90 THEN 3
                WHEN days_past_due >= 30 OR pd_12m >= 0.10 THEN 2
                ELSE 1 END AS ifrs9_stage
    FROM i
)
SELECT *,
       CASE ifrs9_stage WHEN 1 THEN 'Stage 1 (Performing)' WHEN 2 THEN 'Stage 2 (SICR)'
                        WHEN 3 THEN 'Stage 3 (Defaulted)' END AS ifrs9_stage_name
FROM s
