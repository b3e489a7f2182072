-- Stored predictions per scorecard points band.
SELECT CASE WHEN scorecard_points < 500 THEN '1. Poor (< 500)'
            WHEN scorecard_points BETWEEN 500 AND 599 THEN '2. Fair (500-599)'
            WHEN scorecard_points BETWEEN 600 AND 699 THEN '3. Good (600-699)'
            ELSE '4. Excellent (700+)' END AS score_band,
       count(*) AS borrower_count,
       round(avg(pd_12m) * 100, 2) AS avg_pd_12m_pct,
       round(avg(scorecard_points), 0) AS avg_scorecard_points
FROM predictions
GROUP BY 1
ORDER BY 1
