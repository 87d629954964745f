SELECT * REPLACE (unit_price_ngn::VARCHAR::DECIMAL(18, 2) AS unit_price_ngn,
                  unit_cost_ngn::VARCHAR::DECIMAL(18, 2) AS unit_cost_ngn)
FROM cleaned_products
