SELECT transaction_id, transaction_date, product_id, distributor_id, salesperson_id, quantity, revenue_ngn,
       transaction_status, is_returned, delivered_on
FROM cleaned_transaction_loads
QUALIFY load_order = min(load_order) OVER (PARTITION BY transaction_id)
