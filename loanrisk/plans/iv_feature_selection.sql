-- Binned IV per feature for the default cut points and whether it reaches 0.02.
WITH t AS (
    SELECT b.age, b.employment_status, b.annual_income, b.debt_to_income_ratio, b.credit_score_bureau,
           l.loan_amount, l.interest_rate_pct, l.is_defaulted
    FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id WHERE l.is_defaulted IN (0, 1)
), long AS (
    SELECT 'age' AS feature, CASE WHEN age IS NULL THEN NULL ELSE (age::DOUBLE >= 30)::INTEGER + (age::DOUBLE >= 40)::INTEGER + (age::DOUBLE >= 50)::INTEGER + (age::DOUBLE >= 60)::INTEGER END AS idx, NULL::VARCHAR AS level, age IS NULL AS is_missing, is_defaulted FROM t
UNION ALL
    SELECT 'annual_income' AS feature, CASE WHEN annual_income IS NULL THEN NULL ELSE (annual_income::DOUBLE >= 25000)::INTEGER + (annual_income::DOUBLE >= 40000)::INTEGER + (annual_income::DOUBLE >= 60000)::INTEGER END AS idx, NULL::VARCHAR AS level, annual_income IS NULL AS is_missing, is_defaulted FROM t
UNION ALL
    SELECT 'debt_to_income_ratio' AS feature, CASE WHEN debt_to_income_ratio IS NULL THEN NULL ELSE (debt_to_income_ratio::DOUBLE >= 0.2)::INTEGER + (debt_to_income_ratio::DOUBLE >= 0.3)::INTEGER + (debt_to_income_ratio::DOUBLE >= 0.4)::INTEGER + (debt_to_income_ratio::DOUBLE >= 0.5)::INTEGER END AS idx, NULL::VARCHAR AS level, debt_to_income_ratio IS NULL AS is_missing, is_defaulted FROM t
UNION ALL
    SELECT 'credit_score_bureau' AS feature, CASE WHEN credit_score_bureau IS NULL THEN NULL ELSE (credit_score_bureau::DOUBLE >= 550)::INTEGER + (credit_score_bureau::DOUBLE >= 680)::INTEGER END AS idx, NULL::VARCHAR AS level, credit_score_bureau IS NULL AS is_missing, is_defaulted FROM t
UNION ALL
    SELECT 'loan_amount' AS feature, CASE WHEN loan_amount IS NULL THEN NULL ELSE (loan_amount::DOUBLE >= 25000)::INTEGER + (loan_amount::DOUBLE >= 50000)::INTEGER + (loan_amount::DOUBLE >= 100000)::INTEGER END AS idx, NULL::VARCHAR AS level, loan_amount IS NULL AS is_missing, is_defaulted FROM t
UNION ALL
    SELECT 'interest_rate_pct' AS feature, CASE WHEN interest_rate_pct IS NULL THEN NULL ELSE (interest_rate_pct::DOUBLE >= 0.05)::INTEGER + (interest_rate_pct::DOUBLE >= 0.075)::INTEGER + (interest_rate_pct::DOUBLE >= 0.1)::INTEGER END AS idx, NULL::VARCHAR AS level, interest_rate_pct IS NULL AS is_missing, is_defaulted FROM t
UNION ALL
    SELECT 'employment_status', NULL, employment_status, employment_status IS NULL, is_defaulted FROM t
), counts AS (
    SELECT feature, idx, level, is_missing, count(*) AS n,
           count(*) FILTER (WHERE is_defaulted = 0) AS good, count(*) FILTER (WHERE is_defaulted = 1) AS bad
    FROM long GROUP BY feature, idx, level, is_missing
), edges AS (
    SELECT 'age' AS feature, [NULL, 30.0, 40.0, 50.0, 60.0]::DOUBLE[] AS lowers, [30.0, 40.0, 50.0, 60.0, NULL]::DOUBLE[] AS uppers
    UNION ALL
SELECT 'annual_income' AS feature, [NULL, 25000.0, 40000.0, 60000.0]::DOUBLE[] AS lowers, [25000.0, 40000.0, 60000.0, NULL]::DOUBLE[] AS uppers
    UNION ALL
SELECT 'debt_to_income_ratio' AS feature, [NULL, 0.2, 0.3, 0.4, 0.5]::DOUBLE[] AS lowers, [0.2, 0.3, 0.4, 0.5, NULL]::DOUBLE[] AS uppers
    UNION ALL
SELECT 'credit_score_bureau' AS feature, [NULL, 550.0, 680.0]::DOUBLE[] AS lowers, [550.0, 680.0, NULL]::DOUBLE[] AS uppers
    UNION ALL
SELECT 'loan_amount' AS feature, [NULL, 25000.0, 50000.0, 100000.0]::DOUBLE[] AS lowers, [25000.0, 50000.0, 100000.0, NULL]::DOUBLE[] AS uppers
    UNION ALL
SELECT 'interest_rate_pct' AS feature, [NULL, 0.05, 0.075, 0.1]::DOUBLE[] AS lowers, [0.05, 0.075, 0.1, NULL]::DOUBLE[] AS uppers
), numbered AS (
    SELECT c.*,
           CASE WHEN is_missing THEN 0
                ELSE dense_rank() OVER (PARTITION BY c.feature, is_missing ORDER BY idx NULLS FIRST, level NULLS FIRST) END AS bin_id,
           CASE WHEN NOT is_missing THEN e.lowers[idx + 1] END AS lower,
           CASE WHEN NOT is_missing THEN e.uppers[idx + 1] END AS upper
    FROM counts c LEFT JOIN edges e ON e.feature = c.feature
), smoothed AS (
    SELECT *, CASE WHEN good = 0 THEN 0.99 ELSE good END AS g, CASE WHEN bad = 0 THEN 0.99 ELSE bad END AS b FROM numbered
), shares AS (
    SELECT *, g / sum(g) OVER (PARTITION BY feature) AS gs, b / sum(b) OVER (PARTITION BY feature) AS bs FROM smoothed
)
SELECT feature, sum((gs - bs) * ln(gs / bs)) AS total_iv, sum((gs - bs) * ln(gs / bs)) >= 0.02 AS selected
FROM shares GROUP BY feature
