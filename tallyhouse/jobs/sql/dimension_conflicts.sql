WITH cells (model, key_value, column_name, value) AS (
    SELECT 'stage_products', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM stage_products) ON COLUMNS(* EXCLUDE (product_id)))
    UNION ALL SELECT 'stage_distributors', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM stage_distributors) ON COLUMNS(* EXCLUDE (distributor_id)))
    UNION ALL SELECT 'stage_salespersons', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM stage_salespersons) ON COLUMNS(* EXCLUDE (salesperson_id)))
    UNION ALL SELECT 'stage_calendar', *
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM stage_calendar) ON COLUMNS(* EXCLUDE (date)))
)
SELECT model, key_value, column_name, count(DISTINCT value) AS distinct_values,
       min(value) AS least_value, max(value) AS greatest_value
FROM cells
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1
