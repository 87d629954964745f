WITH matched (dimension, key, revenue, matches) AS (
    SELECT 'product', product_id, revenue_ngn,
           (SELECT count(*) FROM stage_products d WHERE d.product_id = s.product_id) FROM sales s
    UNION ALL SELECT 'distributor', distributor_id, revenue_ngn,
           (SELECT count(*) FROM stage_distributors d WHERE d.distributor_id = s.distributor_id) FROM sales s
    UNION ALL SELECT 'salesperson', salesperson_id, revenue_ngn,
           (SELECT count(*) FROM stage_salespersons d WHERE d.salesperson_id = s.salesperson_id) FROM sales s
)
SELECT dimension,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS sales_revenue_ngn,
       coalesce(sum(revenue) FILTER (key IS NULL), 0)::DECIMAL(28, 2) AS null_key_ngn,
       coalesce(sum(revenue) FILTER (key IS NOT NULL AND matches = 0), 0)::DECIMAL(28, 2) AS unknown_key_ngn,
       coalesce(sum(revenue * (matches - 1)) FILTER (matches > 0), 0)::DECIMAL(28, 2) AS repeated_key_ngn,
       coalesce(sum(revenue * matches), 0)::DECIMAL(28, 2) AS matched_revenue_ngn
FROM (VALUES ('product'), ('distributor'), ('salesperson')) AS dimensions (dimension)
LEFT JOIN matched USING (dimension)
GROUP BY dimension
