SELECT transaction_id, transaction_date, quantity, revenue_ngn, transaction_status, is_returned, delivered_on,
       (count(DISTINCT load_order) OVER (PARTITION BY transaction_id))::INTEGER AS times_delivered
FROM staged_transaction_loads
WHERE transaction_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY load_order DESC, transaction_status DESC NULLS LAST, revenue_ngn DESC NULLS LAST,
             quantity DESC NULLS LAST, transaction_date DESC NULLS LAST)
