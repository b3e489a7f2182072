-- Population stability index of the scorecard-band mix: stored predictions against the best line per code of the new run.
WITH s AS (
    SELECT *, CASE WHEN isnan(pd_12m) THEN NULL ELSE pd_12m END AS pd,
              CASE WHEN isnan(pd_lifetime) THEN NULL ELSE pd_lifetime END AS pdl
    FROM score_batch
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY borrower_code
            ORDER BY scored_at DESC, (pd IS NOT NULL) DESC, pd DESC NULLS LAST, pdl DESC NULLS LAST,
                     scorecard_points DESC NULLS LAST, model_type DESC NULLS LAST) AS rn
        FROM s
    ) WHERE rn = 1
), bands AS (
    SELECT unnest(['1. Poor (< 500)', '2. Fair (500-599)', '3. Good (600-699)', '4. Excellent (700+)']) AS score_band
), e AS (
    SELECT CASE WHEN scorecard_points < 500 THEN '1. Poor (< 500)' WHEN scorecard_points BETWEEN 500 AND 599 THEN '2. Fair (500-599)'
                WHEN scorecard_points BETWEEN 600 AND 699 THEN '3. Good (600-699)' ELSE '4. Excellent (700+)' END AS score_band,
           count(*) AS n FROM predictions GROUP BY 1
), a AS (
    SELECT CASE WHEN scorecard_points < 500 THEN '1. Poor (< 500)' WHEN scorecard_points BETWEEN 500 AND 599 THEN '2. Fair (500-599)'
                WHEN scorecard_points BETWEEN 600 AND 699 THEN '3. Good (600-699)' ELSE '4. Excellent (700+)' END AS score_band,
           count(*) AS n FROM best GROUP BY 1
), c AS (
    SELECT bands.score_band, coalesce(e.n, 0) AS expected_count, coalesce(a.n, 0) AS actual_count
    FROM bands LEFT JOIN e USING (score_band) LEFT JOIN a USING (score_band)
), sh AS (
    SELECT *, CASE WHEN expected_count = 0 THEN 0.99 ELSE expected_count END AS ev,
              CASE WHEN actual_count = 0 THEN 0.99 ELSE actual_count END AS av
    FROM c
), shares AS (
    SELECT *, ev / sum(ev) OVER () AS es, av / sum(av) OVER () AS as_ FROM sh
)
SELECT score_band, expected_count, actual_count, (as_ - es) * ln(as_ / es) AS psi_contribution,
       sum((as_ - es) * ln(as_ / es)) OVER () AS psi_total
FROM shares
