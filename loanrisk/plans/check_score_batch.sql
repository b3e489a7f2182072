-- Problem lines of the delivered scoring run, one row per rule.
WITH per_code AS (SELECT borrower_code, count(*) AS n FROM score_batch GROUP BY borrower_code)
SELECT 'pd_missing' AS rule, count(*) FILTER (WHERE pd_12m IS NULL OR isnan(pd_12m)) AS violations FROM score_batch
UNION ALL SELECT 'pd_out_of_range', count(*) FILTER (WHERE NOT isnan(pd_12m) AND (pd_12m < 0 OR pd_12m > 1)) FROM score_batch
UNION ALL SELECT 'points_out_of_range', count(*) FILTER (WHERE scorecard_points < 300 OR scorecard_points > 850) FROM score_batch
UNION ALL SELECT 'unknown_borrower', count(*) FILTER (WHERE borrower_code NOT IN (SELECT borrower_code FROM borrowers)) FROM score_batch
UNION ALL SELECT 'repeated_code', coalesce(sum(n) FILTER (WHERE n > 1), 0) FROM per_code
UNION ALL SELECT 'exact_repeat', (SELECT count(*) FROM score_batch) - (SELECT count(*) FROM (SELECT DISTINCT * FROM score_batch))
