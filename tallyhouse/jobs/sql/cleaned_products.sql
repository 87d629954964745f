SELECT * REPLACE (nullif(unit_price_ngn::VARCHAR, 'nan')::DOUBLE AS unit_price_ngn,
                  nullif(unit_cost_ngn::VARCHAR, 'nan')::DOUBLE AS unit_cost_ngn)
FROM sheet_products
