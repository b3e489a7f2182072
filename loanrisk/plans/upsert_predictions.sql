-- Stored predictions after merging the delivered scoring run.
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
), src AS (
    SELECT borrower_code, try_cast(round(pd, 6) AS DECIMAL(8,6)) AS pd_12m,
           try_cast(round(pdl, 6) AS DECIMAL(8,6)) AS pd_lifetime, scorecard_points, model_type
    FROM best
)
SELECT p.pred_id, p.borrower_code,
       CASE WHEN src.borrower_code IS NULL THEN p.pd_12m ELSE src.pd_12m END AS pd_12m,
       CASE WHEN src.borrower_code IS NULL THEN p.pd_lifetime ELSE src.pd_lifetime END AS pd_lifetime,
       CASE WHEN src.borrower_code IS NULL THEN p.scorecard_points ELSE src.scorecard_points END AS scorecard_points,
       CASE WHEN src.borrower_code IS NULL THEN p.model_type ELSE src.model_type END AS model_type,
       p.calc_date
FROM predictions p LEFT JOIN src ON src.borrower_code = p.borrower_code
UNION ALL
SELECT (SELECT max(pred_id) FROM predictions) + row_number() OVER (ORDER BY borrower_code), borrower_code,
       pd_12m, pd_lifetime, scorecard_points, model_type, DATE '2025-12-31'
FROM src WHERE borrower_code NOT IN (SELECT borrower_code FROM predictions)
