-- Exact AUC (ties count one half), Gini and KS of stored PDs against the default flag of scored loans.
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY borrower_code ORDER BY pred_id DESC) AS rn FROM predictions) WHERE rn = 1),
r AS (SELECT pd_12m, is_defaulted FROM (SELECT l.loan_id, l.loan_code, b.borrower_code, l.current_balance AS ead, l.collateral_value, l.days_past_due, l.is_defaulted, p.pd_12m, p.pd_lifetime, p.scorecard_points FROM loans l JOIN borrowers b ON l.borrower_id = b.borrower_id JOIN p ON p.borrower_code = b.borrower_code) WHERE pd_12m IS NOT NULL AND is_defaulted IN (0, 1)),
c AS (SELECT pd_12m AS score, count(*) FILTER (WHERE is_defaulted = 1) AS bad, count(*) FILTER (WHERE is_defaulted = 0) AS good
      FROM r GROUP BY 1),
cum AS (SELECT *, sum(good) OVER (ORDER BY score ROWS UNBOUNDED PRECEDING) AS cg,
                  sum(bad) OVER (ORDER BY score ROWS UNBOUNDED PRECEDING) AS cb FROM c),
t AS (SELECT sum(good)::DOUBLE AS g, sum(bad)::DOUBLE AS b FROM c),
m AS (
    SELECT (SELECT g FROM t) AS g, (SELECT b FROM t) AS b,
           sum(bad * ((cg - good) + good / 2.0)) AS wins,
           max(abs(cb / (SELECT b FROM t) - cg / (SELECT g FROM t))) AS ks_raw
    FROM cum
)
SELECT (coalesce(g, 0) + coalesce(b, 0))::BIGINT AS n_rows, coalesce(b, 0)::BIGINT AS n_bad,
       CASE WHEN g > 0 AND b > 0 THEN wins / (g * b) END AS auc,
       CASE WHEN g > 0 AND b > 0 THEN 2 * wins / (g * b) - 1 END AS gini,
       CASE WHEN g > 0 AND b > 0 THEN ks_raw END AS ks
FROM m
