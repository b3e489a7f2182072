-- Default rate and volume per origination quarter beside the quarter-end macro values.
WITH v AS (
    SELECT year(origination_date)::INTEGER AS origination_year, quarter(origination_date)::INTEGER AS origination_quarter,
           count(*) AS loans,
           CASE WHEN count(is_defaulted) = 0 THEN NULL
                ELSE (count(*) FILTER (WHERE is_defaulted = 1))::DOUBLE / count(is_defaulted) END AS default_rate,
           sum(loan_amount) AS total_amount
    FROM loans GROUP BY 1, 2
), m AS (
    SELECT year(record_date)::INTEGER AS origination_year, (month(record_date) / 3)::INTEGER AS origination_quarter,
           gdp_growth_pct::DOUBLE AS gdp_growth, unemployment_rate_pct::DOUBLE AS unemployment_rate,
           ecb_refi_rate_pct::DOUBLE AS refi_rate
    FROM macro_credit WHERE month(record_date) % 3 = 0
)
SELECT v.*, m.gdp_growth, m.unemployment_rate, m.refi_rate
FROM v LEFT JOIN m USING (origination_year, origination_quarter)
