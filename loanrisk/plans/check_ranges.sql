-- Stored PDs outside [0, 1] and points outside [300, 850].
SELECT 'predictions' AS table_name, 'pd_12m' AS column_name, 0.0 AS lower_bound, 1.0 AS upper_bound,
       count(*) FILTER (WHERE pd_12m < 0 OR pd_12m > 1) AS violations,
       count(*) FILTER (WHERE pd_12m < 0 OR pd_12m > 1) = 0 AS passed FROM predictions
UNION ALL
SELECT 'predictions', 'pd_lifetime', 0.0, 1.0, count(*) FILTER (WHERE pd_lifetime < 0 OR pd_lifetime > 1),
       count(*) FILTER (WHERE pd_lifetime < 0 OR pd_lifetime > 1) = 0 FROM predictions
UNION ALL
SELECT 'predictions', 'scorecard_points', 300.0, 850.0, count(*) FILTER (WHERE scorecard_points < 300 OR scorecard_points > 850),
       count(*) FILTER (WHERE scorecard_points < 300 OR scorecard_points > 850) = 0 FROM predictions
