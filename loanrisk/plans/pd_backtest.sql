-- Per points band of the scored loans: observed defaults against sum(pd) -/+ 1.96 * sqrt(sum(pd * (1 - pd))).
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY borrower_code ORDER BY pred_id DESC) AS rn FROM predictions) WHERE rn = 1
), i AS (
    SELECT l.is_defaulted, p.pd_12m::DOUBLE AS pd, p.scorecard_points
    FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id JOIN p ON p.borrower_code = b.borrower_code
    WHERE p.pd_12m IS NOT NULL AND l.is_defaulted IN (0, 1)
), a AS (
    SELECT CASE WHEN scorecard_points < 500 THEN '1. Poor (< 500)'
                WHEN scorecard_points BETWEEN 500 AND 599 THEN '2. Fair (500-599)'
                WHEN scorecard_points BETWEEN 600 AND 699 THEN '3. Good (600-699)'
                ELSE '4. Excellent (700+)' END AS score_band,
           count(*) AS loans, sum(pd) AS expected_defaults, count(*) FILTER (WHERE is_defaulted = 1) AS observed_defaults,
           1.96 * sqrt(greatest(sum(pd * (1 - pd)), 0)) AS spread
    FROM i GROUP BY 1
)
SELECT score_band, loans, expected_defaults, observed_defaults, expected_defaults - spread AS lower_bound,
       expected_defaults + spread AS upper_bound,
       observed_defaults BETWEEN expected_defaults - spread AND expected_defaults + spread AS within_interval
FROM a
