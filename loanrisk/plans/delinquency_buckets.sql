-- The loan book per days-past-due bucket.
SELECT CASE WHEN days_past_due IS NULL THEN 'unknown' WHEN days_past_due <= 0 THEN 'current'
            WHEN days_past_due < 30 THEN '1-29' WHEN days_past_due < 90 THEN '30-89' ELSE '90+' END AS dpd_bucket,
       count(*) AS loans, sum(current_balance) AS total_balance, count(*) FILTER (WHERE is_defaulted = 1) AS defaulted
FROM loans GROUP BY 1
