-- PD and provision of every scored loan, weighted over the macro scenarios published last before 2025-12-31.
WITH current AS (
    SELECT * FROM macro_scenarios
    WHERE published_on = (SELECT max(published_on) FROM macro_scenarios WHERE published_on <= DATE '2025-12-31')
), forecasts AS (
    SELECT scenario_id, avg(f.gdp_growth_pct) AS gdp, avg(f.unemployment_rate_pct) AS unemployment, avg(f.ecb_refi_rate_pct) AS refi
    FROM (SELECT scenario_id, unnest(path) AS f FROM current)
    WHERE f.forecast_date > DATE '2025-12-31' AND f.forecast_date <= DATE '2026-12-31'
    GROUP BY scenario_id
), past AS (SELECT * FROM macro_credit WHERE record_date <= DATE '2025-12-31'),
latest AS (
    SELECT (SELECT gdp_growth_pct FROM past WHERE gdp_growth_pct IS NOT NULL ORDER BY record_date DESC, macro_id DESC LIMIT 1)::DOUBLE AS gdp,
           (SELECT unemployment_rate_pct FROM past WHERE unemployment_rate_pct IS NOT NULL ORDER BY record_date DESC, macro_id DESC LIMIT 1)::DOUBLE AS unemployment,
           (SELECT ecb_refi_rate_pct FROM past WHERE ecb_refi_rate_pct IS NOT NULL ORDER BY record_date DESC, macro_id DESC LIMIT 1)::DOUBLE AS refi
), shifts AS (
    SELECT weight::DOUBLE / (SELECT sum(weight)::DOUBLE FROM current) AS w,
           coalesce(-10 * (f.gdp - l.gdp), 0) + coalesce(15 * (f.unemployment - l.unemployment), 0) + coalesce(5 * (f.refi - l.refi), 0) AS shift
    FROM current LEFT JOIN forecasts f USING (scenario_id), latest l
), p AS (
    SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY borrower_code ORDER BY pred_id DESC) = 1
), i AS (
    SELECT l.loan_id, p.pd_12m, greatest(least(p.pd_12m::DOUBLE, 0.9999), 0.0001) AS q,
           CASE WHEN l.is_defaulted = 1 OR l.days_past_due >= 90 THEN 3
                WHEN l.days_past_due >= 30 OR p.pd_12m >= 0.10 THEN 2 ELSE 1 END AS ifrs9_stage,
           CASE WHEN l.current_balance IS NULL OR l.collateral_value IS NULL THEN NULL
                WHEN l.current_balance <= 0 THEN 0
                ELSE least(greatest(l.current_balance - l.collateral_value * 0.80, 0.05 * l.current_balance), 0.90 * l.current_balance)
           END::DOUBLE AS loss
    FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id JOIN p ON p.borrower_code = b.borrower_code
), each AS (
    SELECT i.*, w, CASE WHEN pd_12m IS NOT NULL THEN 1 / (1 + exp(-(ln(q / (1 - q)) + shift))) END AS pd FROM i, shifts
)
SELECT loan_id, ifrs9_stage, CASE WHEN count(pd) > 0 THEN sum(w * pd) END AS pd_12m_forward,
       sum(w * loss * CASE ifrs9_stage WHEN 1 THEN pd WHEN 2 THEN 1 - pow(1 - pd, 3) ELSE 1 END) AS ecl_forward
FROM each GROUP BY loan_id, ifrs9_stage
