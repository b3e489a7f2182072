-- Default rate and volume per origination quarter.
SELECT year(origination_date)::INTEGER AS origination_year, quarter(origination_date)::INTEGER AS origination_quarter,
       count(*) AS loans, count(*) FILTER (WHERE is_defaulted = 1) AS defaulted,
       CASE WHEN count(is_defaulted) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_defaulted = 1))::DOUBLE / count(is_defaulted) END AS default_rate,
       sum(loan_amount) AS total_amount, sum(current_balance) AS total_balance
FROM loans GROUP BY 1, 2
