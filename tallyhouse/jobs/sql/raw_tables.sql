FROM (VALUES ('dim_products', 'replace'), ('dim_distributors', 'replace'), ('dim_salespersons', 'replace'),
             ('dim_date', 'replace'), ('fct_transactions', 'append'), ('fct_monthly_targets', 'append')
) AS declared (table_name, load_mode)
