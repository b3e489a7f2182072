-- Raw information value of each candidate feature, every distinct value (and NULL) a group.
WITH t AS (
    SELECT b.borrower_code, b.age, b.employment_status, b.annual_income, b.debt_to_income_ratio, b.credit_score_bureau,
           l.loan_amount, l.interest_rate_pct, l.is_defaulted
    FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id WHERE l.is_defaulted IN (0, 1)
), long AS (
    SELECT 'borrower_code' AS feature, borrower_code::VARCHAR AS value, is_defaulted FROM t
    UNION ALL SELECT 'age', age::VARCHAR, is_defaulted FROM t
    UNION ALL SELECT 'employment_status', employment_status, is_defaulted FROM t
    UNION ALL SELECT 'annual_income', annual_income::VARCHAR, is_defaulted FROM t
    UNION ALL SELECT 'debt_to_income_ratio', debt_to_income_ratio::VARCHAR, is_defaulted FROM t
    UNION ALL SELECT 'credit_score_bureau', credit_score_bureau::VARCHAR, is_defaulted FROM t
    UNION ALL SELECT 'loan_amount', loan_amount::VARCHAR, is_defaulted FROM t
    UNION ALL SELECT 'interest_rate_pct', interest_rate_pct::VARCHAR, is_defaulted FROM t
), g AS (
    SELECT feature, value,
           CASE WHEN count(*) FILTER (WHERE is_defaulted = 0) = 0 THEN 0.99 ELSE count(*) FILTER (WHERE is_defaulted = 0) END AS good,
           CASE WHEN count(*) FILTER (WHERE is_defaulted = 1) = 0 THEN 0.99 ELSE count(*) FILTER (WHERE is_defaulted = 1) END AS bad
    FROM long GROUP BY feature, value
), s AS (
    SELECT *, good / sum(good) OVER (PARTITION BY feature) AS gs, bad / sum(bad) OVER (PARTITION BY feature) AS bs FROM g
)
SELECT feature AS feature_name, sum((gs - bs) * ln(gs / bs)) AS information_value FROM s GROUP BY feature
