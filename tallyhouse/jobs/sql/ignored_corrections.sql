SELECT transaction_id, delivered_on, transaction_status, quantity, revenue_ngn, stored_status, stored_revenue_ngn
FROM staged_transaction_loads sent
JOIN (SELECT transaction_id, min(load_order) AS stored_in,
             max(transaction_status) AS stored_status, max(revenue_ngn) AS stored_revenue_ngn
      FROM stored_transactions GROUP BY ALL) USING (transaction_id)
WHERE load_order > stored_in AND NOT EXISTS (
    FROM stored_transactions kept
    WHERE kept.transaction_id = sent.transaction_id
      AND kept.transaction_status IS NOT DISTINCT FROM sent.transaction_status
      AND kept.quantity IS NOT DISTINCT FROM sent.quantity
      AND kept.revenue_ngn IS NOT DISTINCT FROM sent.revenue_ngn)
