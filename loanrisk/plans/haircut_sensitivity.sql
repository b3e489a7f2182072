-- Total provision per stage for collateral haircuts 0.0 to 0.5.
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY borrower_code ORDER BY pred_id DESC) AS rn FROM predictions) WHERE rn = 1),
i AS (SELECT l.loan_id, l.loan_code, b.borrower_code, l.current_balance AS ead, l.collateral_value, l.days_past_due, l.is_defaulted, p.pd_12m, p.pd_lifetime, p.scorecard_points FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id JOIN p ON p.borrower_code = b.borrower_code),
h AS (SELECT unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5]::DECIMAL(3,2)[]) AS haircut),
s AS (
    SELECT h.haircut, i.*,
           CASE WHEN is_defaulted = 1 OR days_past_due >= 90 THEN 3
                WHEN days_past_due >= 30 OR pd_12m >= 0.10 THEN 2 ELSE 1 END AS ifrs9_stage,
           CASE WHEN ead IS NULL OR collateral_value IS NULL THEN NULL WHEN ead <= 0 THEN 0
                ELSE least(greatest(ead - collateral_value * (1 - h.haircut), 0.05 * ead), 0.90 * ead) END AS loss
    FROM i, h
)
SELECT haircut, ifrs9_stage, count(*) AS loans,
       sum(round(CASE ifrs9_stage WHEN 1 THEN pd_12m WHEN 2 THEN pd_lifetime ELSE 1 END * loss, 2)) AS total_ecl
FROM s GROUP BY 1, 2
