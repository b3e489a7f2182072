-- Normal forms (trimmed, upper-cased) held by two or more distinct exact codes across both tables.
WITH codes AS (SELECT borrower_code FROM borrowers UNION SELECT borrower_code FROM predictions),
norm AS (SELECT borrower_code, upper(regexp_replace(borrower_code, '^\s+|\s+$', '', 'g')) AS normal_code FROM codes)
SELECT n.normal_code, count(*) AS variants,
       (SELECT count(*) FROM borrowers b WHERE upper(regexp_replace(b.borrower_code, '^\s+|\s+$', '', 'g')) = n.normal_code) AS in_borrowers,
       (SELECT count(*) FROM predictions p WHERE upper(regexp_replace(p.borrower_code, '^\s+|\s+$', '', 'g')) = n.normal_code) AS in_predictions
FROM norm n GROUP BY n.normal_code HAVING count(*) >= 2
