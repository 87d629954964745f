-- One row for every row that the raw layer stores: its key, the sum of its amounts and its load.
SELECT 'fct_transactions' AS table_name, transaction_id AS key, list_sum([*COLUMNS('_ngn$')]) AS amount,
       length(notes) AS notes_chars, delivered_on
FROM cleaned_transaction_loads
QUALIFY load_order = min(load_order) OVER (PARTITION BY transaction_id)
UNION ALL SELECT 'fct_monthly_targets', record_id, list_sum([*COLUMNS('_ngn$')]), 0, NULL FROM clean_monthly_targets
UNION ALL SELECT 'dim_products', product_id, list_sum([unit_price_ngn, unit_cost_ngn]), 0, NULL FROM cleaned_products
UNION ALL SELECT 'dim_distributors', distributor_id, 0, 0, NULL FROM sheet_distributors
UNION ALL SELECT 'dim_salespersons', salesperson_id, monthly_target_ngn, 0, NULL FROM clean_salespersons
UNION ALL SELECT 'dim_date', date::VARCHAR, 0, 0, NULL FROM sheet_calendar
