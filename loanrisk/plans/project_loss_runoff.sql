-- Monthly exposure and expected losses of the performing book, repaid in equal instalments from 2025-12-31 on.
WITH p AS (
    SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY borrower_code ORDER BY pred_id DESC) = 1
), i AS (
    SELECT l.current_balance::DOUBLE AS ead, l.collateral_value::DOUBLE AS collateral, l.interest_rate_pct::DOUBLE / 12 AS r,
           1 - least(greatest(p.pd_12m::DOUBLE, 0), 1) AS survival,
           year(origination_date) * 12 + month(origination_date) + term_months - (2025 * 12 + 12) AS ahead,
           CASE WHEN l.is_defaulted = 1 OR l.days_past_due >= 90 THEN 3
                WHEN l.days_past_due >= 30 OR p.pd_12m >= 0.10 THEN 2 ELSE 1 END AS ifrs9_stage
    FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id JOIN p ON p.borrower_code = b.borrower_code
    WHERE l.current_balance > 0 AND l.collateral_value IS NOT NULL AND l.interest_rate_pct IS NOT NULL AND p.pd_12m IS NOT NULL
), n AS (SELECT *, CASE WHEN ahead < 1 THEN 36 ELSE ahead END AS n FROM i WHERE ifrs9_stage < 3),
m AS (SELECT *, unnest(range(1, n + 1)) AS k FROM n),
b AS (
    SELECT *, CASE WHEN r = 0 THEN ead * (n - k + 1) / n ELSE ead * (pow(1 + r, n) - pow(1 + r, k - 1)) / (pow(1 + r, n) - 1) END AS owed,
           pow(survival, (k - 1) / 12.0) AS before, pow(survival, k / 12.0) AS after
    FROM m
), x AS (
    SELECT *, (before - after) * least(greatest(owed - collateral * 0.8, 0.05 * owed), 0.9 * owed) AS loss FROM b
)
SELECT last_day(DATE '2025-12-01' + to_months(k::INTEGER)) AS month_end, ifrs9_stage, count(*) AS loans, sum(owed * before) AS exposure,
       sum(loss) AS expected_loss, sum(loss / pow(1 + r, k)) AS discounted_loss
FROM x GROUP BY k, ifrs9_stage
