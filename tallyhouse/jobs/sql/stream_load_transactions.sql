SELECT transaction_id, delivered_on, transaction_date, product_id, distributor_id, quantity, revenue_ngn,
       transaction_status, is_returned
FROM stored_transactions
WHERE delivered_on IS NOT NULL
