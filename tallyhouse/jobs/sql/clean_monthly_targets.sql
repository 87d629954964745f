SELECT * EXCLUDE (delivered_on) FROM cleaned_target_loads WHERE delivered_on IS NULL
