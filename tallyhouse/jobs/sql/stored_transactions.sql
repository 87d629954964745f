-- What the append-only load has stored after the last delivery.
FROM staged_transaction_loads
QUALIFY load_order = min(load_order) OVER (PARTITION BY transaction_id)
