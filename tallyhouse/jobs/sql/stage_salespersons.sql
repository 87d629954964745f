SELECT * REPLACE (monthly_target_ngn::VARCHAR::DECIMAL(18, 2) AS monthly_target_ngn)
FROM clean_salespersons
