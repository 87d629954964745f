SELECT transaction_id, transaction_date, product_id,
       (SELECT min(product_name) FROM stage_products p WHERE p.product_id = t.product_id) AS product_name,
       category, distributor_id, region AS distributor_region,
       (SELECT min(outlet_type) FROM stage_distributors d WHERE d.distributor_id = t.distributor_id) AS outlet_type,
       salesperson_id,
       (SELECT min(s.region) FROM stage_salespersons s WHERE s.salesperson_id = t.salesperson_id) AS salesperson_region,
       (SELECT min(team) FROM stage_salespersons s WHERE s.salesperson_id = t.salesperson_id) AS team,
       (SELECT min(is_weekend) FROM stage_calendar WHERE date = transaction_date) AS is_weekend,
       quantity, revenue_ngn, gross_profit_ngn, is_returned
FROM described_transactions t
