-- Workbook staging sheet: per stage totals, mean PD, mean unrounded LGD and coverage as a fraction.
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY borrower_code ORDER BY pred_id DESC) AS rn FROM predictions) WHERE rn = 1),
s AS (SELECT i.*, CASE WHEN is_defaulted = 1 OR days_past_due >= 90 THEN 3 WHEN days_past_due >= 30 OR pd_12m >= 0.10 THEN 2 ELSE 1 END AS ifrs9_stage, CASE WHEN ead IS NULL OR collateral_value IS NULL THEN NULL WHEN ead <= 0 THEN 0 ELSE least(greatest(ead - collateral_value * 0.80, 0.05 * ead), 0.90 * ead) END AS loss FROM (SELECT l.loan_id, l.loan_code, b.borrower_code, l.current_balance AS ead, l.collateral_value, l.days_past_due, l.is_defaulted, p.pd_12m, p.pd_lifetime, p.scorecard_points FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id JOIN p ON p.borrower_code = b.borrower_code) i),
e AS (
    SELECT *, CASE WHEN ead IS NULL OR collateral_value IS NULL THEN NULL WHEN ead <= 0 THEN 0.05
                   ELSE loss::DOUBLE / ead::DOUBLE END AS lgd_exact,
              round(CASE ifrs9_stage WHEN 1 THEN pd_12m WHEN 2 THEN pd_lifetime ELSE 1 END * loss, 2) AS ecl_amount
    FROM s
)
SELECT 'Stage ' || ifrs9_stage AS stage_label, count(*) AS loan_count, sum(ead) AS total_ead, sum(ecl_amount) AS total_ecl,
       avg(pd_12m::DOUBLE) AS avg_pd_12m, avg(lgd_exact) AS avg_lgd,
       CASE WHEN sum(ead) = 0 THEN NULL ELSE sum(ecl_amount)::DOUBLE / sum(ead)::DOUBLE END AS coverage_ratio
FROM e GROUP BY ifrs9_stage
