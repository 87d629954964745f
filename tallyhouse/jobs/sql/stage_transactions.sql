SELECT * EXCLUDE (delivered_on, load_order) FROM staged_transaction_loads WHERE delivered_on IS NULL
