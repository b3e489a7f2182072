-- The 20 borrowers with the largest balance and their share of the book.
WITH agg AS (
    SELECT borrower_id, count(*) AS loans, sum(current_balance) AS total_balance
    FROM loans WHERE borrower_id IS NOT NULL GROUP BY borrower_id
), ranked AS (
    SELECT a.*, b.borrower_code,
           row_number() OVER (ORDER BY a.total_balance DESC NULLS LAST, a.borrower_id ASC) AS exposure_rank
    FROM agg a LEFT JOIN borrowers b ON b.borrower_id = a.borrower_id
)
SELECT exposure_rank::INTEGER AS exposure_rank, borrower_id, borrower_code, loans, total_balance,
       total_balance::DOUBLE / (SELECT sum(current_balance) FROM loans)::DOUBLE AS share_of_book
FROM ranked WHERE exposure_rank <= 20 ORDER BY exposure_rank
