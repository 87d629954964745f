-- Staged transactions with their month and quarter, and the least category and region listed for their ids.
SELECT t.*,
       date_trunc('month', transaction_date)::DATE AS month_start,
       date_trunc('quarter', transaction_date)::DATE AS quarter_start,
       (SELECT min(category) FROM stage_products p WHERE p.product_id = t.product_id) AS category,
       (SELECT min(region) FROM stage_distributors d WHERE d.distributor_id = t.distributor_id) AS region
FROM stage_transactions t
