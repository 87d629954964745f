SELECT * EXCLUDE (delivered_on, list_number) FROM cleaned_distributor_loads WHERE delivered_on IS NULL
