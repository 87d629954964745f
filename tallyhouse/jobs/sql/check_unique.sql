SELECT model, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'stage_transactions', transaction_id, t::VARCHAR FROM sheet_transactions t
    UNION ALL SELECT 'stage_products', product_id, t::VARCHAR FROM sheet_products t
    UNION ALL SELECT 'stage_distributors', distributor_id, t::VARCHAR FROM sheet_distributors t
    UNION ALL SELECT 'stage_salespersons', salesperson_id, t::VARCHAR FROM sheet_salespersons t
    UNION ALL SELECT 'stage_monthly_targets', record_id, t::VARCHAR FROM sheet_monthly_targets t
    UNION ALL SELECT 'stage_calendar', date::VARCHAR, t::VARCHAR FROM sheet_calendar t
) AS keyed (model, key_value, whole_row)
WHERE key_value IS NOT NULL
GROUP BY model, key_value
HAVING count(*) > 1
