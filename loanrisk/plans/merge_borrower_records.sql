-- Borrower records whose codes share a normal form (trimmed, upper-cased), merged into the one with the smallest id.
WITH b AS (SELECT *, upper(regexp_replace(borrower_code, '^\s+|\s+$', '', 'g')) AS code FROM borrowers),
ranked AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY created_at NULLS FIRST, borrower_id) AS age_rank FROM b),
held AS (SELECT code, count(*) AS loans FROM loans JOIN b USING (borrower_id) GROUP BY code),
scored AS (SELECT upper(regexp_replace(borrower_code, '^\s+|\s+$', '', 'g')) AS code, max(pred_id) AS pred_id FROM predictions GROUP BY 1)
SELECT min(borrower_id) AS borrower_id, code AS borrower_code,
       arg_max(age, age_rank) FILTER (age IS NOT NULL) AS age,
       arg_max(employment_status, age_rank) FILTER (employment_status IS NOT NULL) AS employment_status,
       arg_max(annual_income, age_rank) FILTER (annual_income IS NOT NULL) AS annual_income,
       arg_max(debt_to_income_ratio, age_rank) FILTER (debt_to_income_ratio IS NOT NULL) AS debt_to_income_ratio,
       arg_max(credit_score_bureau, age_rank) FILTER (credit_score_bureau IS NOT NULL) AS credit_score_bureau,
       count(*) AS records, coalesce(any_value(held.loans), 0) AS loans, any_value(scored.pred_id) AS pred_id
FROM ranked LEFT JOIN held USING (code) LEFT JOIN scored USING (code)
GROUP BY code
