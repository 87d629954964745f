SELECT transaction_id, transaction_date, product_id, salesperson_id, transaction_status, revenue_ngn, reasons
FROM (
    SELECT *, concat_ws(',',
        if(transaction_id IS NULL, 'null_id', NULL),
        if(count(transaction_id) OVER (PARTITION BY transaction_id) > 1, 'repeated_id', NULL),
        CASE WHEN product_id IS NULL THEN 'null_product'
             WHEN NOT EXISTS (FROM stage_products p WHERE p.product_id = t.product_id) THEN 'unknown_product' END,
        CASE WHEN salesperson_id IS NULL THEN 'null_salesperson'
             WHEN NOT EXISTS (FROM stage_salespersons s WHERE s.salesperson_id = t.salesperson_id)
                 THEN 'unknown_salesperson' END,
        if(transaction_status NOT IN ('Completed', 'Returned', 'Pending'), 'bad_status', NULL),
        if(revenue_ngn IS NULL, 'null_revenue', NULL)) AS reasons
    FROM stage_transactions t
)
WHERE reasons <> ''
