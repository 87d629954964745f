SELECT 'stage_transactions' AS model, 'product_id' AS column_name,
       transaction_id AS row_key, product_id AS missing_value
FROM stage_transactions ANTI JOIN stage_products USING (product_id)
WHERE product_id IS NOT NULL
UNION ALL
SELECT 'stage_transactions', 'salesperson_id', transaction_id, salesperson_id
FROM stage_transactions ANTI JOIN stage_salespersons USING (salesperson_id)
WHERE salesperson_id IS NOT NULL
UNION ALL
SELECT 'stage_monthly_targets', 'salesperson_id', record_id, salesperson_id
FROM stage_monthly_targets ANTI JOIN stage_salespersons USING (salesperson_id)
WHERE salesperson_id IS NOT NULL
