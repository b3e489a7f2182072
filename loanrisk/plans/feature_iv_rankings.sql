-- Stored information values ranked, with a four-decimal display value.
SELECT iv_id, feature_name, information_value, predictive_power,
       round(information_value, 4)::DECIMAL(8,4) AS iv_formatted
FROM feature_iv
ORDER BY information_value DESC, feature_name ASC
