SELECT transaction_id, delivered_on,
       lag(max(transaction_status)) OVER (PARTITION BY transaction_id ORDER BY load_order) AS previous_status,
       max(transaction_status) AS new_status
FROM cleaned_transaction_loads
WHERE transaction_id IS NOT NULL AND transaction_status IS NOT NULL
GROUP BY transaction_id, delivered_on, load_order
QUALIFY previous_status <> new_status
