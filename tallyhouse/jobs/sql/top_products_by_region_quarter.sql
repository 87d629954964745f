SELECT region, quarter_start,
       (row_number() OVER (PARTITION BY region, quarter_start ORDER BY sum(revenue_ngn) DESC, product_id))::INTEGER
           AS "position",
       product_id, sum(revenue_ngn)::DECIMAL(28, 2) AS total_revenue_ngn, sum(quantity)::BIGINT AS total_units_sold
FROM sales
WHERE quarter_start IS NOT NULL AND product_id IS NOT NULL AND revenue_ngn IS NOT NULL
GROUP BY region, quarter_start, product_id
QUALIFY "position" <= 5
