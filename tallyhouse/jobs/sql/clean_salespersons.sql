SELECT * REPLACE (regexp_replace(region, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS region,
                  nullif(monthly_target_ngn::VARCHAR, 'nan')::DOUBLE AS monthly_target_ngn)
FROM sheet_salespersons
