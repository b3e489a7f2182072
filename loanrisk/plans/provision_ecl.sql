-- This run's ECL snapshot (as of 2025-12-31, haircut 20 %), one row per scored loan.
WITH p AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY borrower_code ORDER BY pred_id DESC) AS rn
        FROM predictions
    ) WHERE rn = 1
), i AS (
    SELECT l.loan_id, l.current_balance AS ead, l.collateral_value, l.days_past_due, l.is_defaulted,
           p.pd_12m, p.pd_lifetime
    FROM loans l
    JOIN borrowers b ON l.borrower_id = b.borrower_id
    JOIN p ON p.borrower_code = b.borrower_code
), s AS (
    SELECT *,
           CASE WHEN is_defaulted = 1 OR days_past_due >= 90 THEN 3
                WHEN days_past_due >= 30 OR pd_12m >= 0.10 THEN 2
                ELSE 1 END AS ifrs9_stage,
           CASE WHEN ead IS NULL OR collateral_value IS NULL THEN NULL
                WHEN ead <= 0 THEN 0
                ELSE least(greatest(ead - collateral_value * 0.80, 0.05 * ead), 0.90 * ead) END AS loss
    FROM i
)
SELECT loan_id AS ecl_id, loan_id, DATE '2025-12-31' AS calc_date, ifrs9_stage, pd_12m, pd_lifetime,
       CASE WHEN ead IS NULL OR collateral_value IS NULL THEN NULL
            WHEN ead <= 0 THEN 0.05
            ELSE round(loss::DOUBLE / ead::DOUBLE, 4) END::DECIMAL(6,4) AS lgd,
       ead,
       round(CASE ifrs9_stage WHEN 1 THEN pd_12m WHEN 2 THEN pd_lifetime ELSE 1 END * loss, 2)::DECIMAL(12,2) AS ecl_amount
FROM s
