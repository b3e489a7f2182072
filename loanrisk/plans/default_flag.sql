-- The 90-days-past-due flag beside the stored flag.
SELECT loan_id, days_past_due,
       CASE WHEN days_past_due >= 90 THEN 1 WHEN days_past_due IS NOT NULL THEN 0 END AS default_flag,
       is_defaulted
FROM loans
