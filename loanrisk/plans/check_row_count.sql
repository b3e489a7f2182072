-- The loan portfolio holds at least 2000 loans.
SELECT 'loans' AS table_name, count(*) AS row_count, 2000::BIGINT AS minimum, count(*) >= 2000 AS passed FROM loans
