-- Three-year lifetime PD from each stored 12-month PD.
SELECT pred_id, pd_12m, 1 - pow(1 - pd_12m::DOUBLE, 3) AS pd_lifetime FROM predictions
