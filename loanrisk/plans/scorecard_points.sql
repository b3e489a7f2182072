-- Scorecard points: 600 at odds 50, 20 points to double the odds, PD bounded, points bounded and truncated.
SELECT pred_id, pd_12m,
       CASE WHEN pd_12m IS NULL THEN NULL
            ELSE floor(least(greatest(600 + 20 / ln(2) * ln(((1 - p) / p) / 50), 300), 850))::INTEGER END AS scorecard_points
FROM (SELECT *, least(greatest(pd_12m::DOUBLE, 0.0001), 0.9999) AS p FROM predictions)
