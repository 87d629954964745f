SELECT * EXCLUDE (delivered_on, load_order) FROM cleaned_transaction_loads WHERE delivered_on IS NULL
