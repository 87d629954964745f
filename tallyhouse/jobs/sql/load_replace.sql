SELECT * EXCLUDE (list_number) FROM cleaned_distributor_loads QUALIFY list_number = max(list_number) OVER ()
