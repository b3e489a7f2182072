-- Mean predicted PD and observed default rate per points band of the scored loans.
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY borrower_code ORDER BY pred_id DESC) AS rn FROM predictions) WHERE rn = 1
), i AS (
    SELECT l.is_defaulted, p.pd_12m, p.scorecard_points
    FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id JOIN p ON p.borrower_code = b.borrower_code
    WHERE p.pd_12m IS NOT NULL
)
SELECT CASE WHEN scorecard_points < 500 THEN '1. Poor (< 500)'
            WHEN scorecard_points BETWEEN 500 AND 599 THEN '2. Fair (500-599)'
            WHEN scorecard_points BETWEEN 600 AND 699 THEN '3. Good (600-699)'
            ELSE '4. Excellent (700+)' END AS score_band,
       count(*) AS loans, avg(pd_12m::DOUBLE) AS mean_pd_12m, count(*) FILTER (WHERE is_defaulted = 1) AS defaults,
       CASE WHEN count(is_defaulted) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_defaulted = 1))::DOUBLE / count(is_defaulted) END AS observed_default_rate
FROM i GROUP BY 1
