-- EAD and unrounded LGD with a 20 % collateral haircut.
SELECT loan_id, current_balance AS ead,
       CASE
           WHEN current_balance IS NULL OR collateral_value IS NULL THEN NULL
           WHEN current_balance <= 0 THEN 0.05
           ELSE least(greatest(current_balance - collateral_value * 0.80, 0.05 * current_balance),
                      0.90 * current_balance)::DOUBLE / current_balance::DOUBLE
       END AS lgd
FROM loans
