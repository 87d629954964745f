SELECT product_id, count(*) AS observations,
       exp(regr_intercept(ln(quantity), discount_pct)) AS base_quantity,
       exp(regr_slope(ln(quantity), discount_pct)) AS factor_per_point
FROM clean_transactions
WHERE NOT is_returned AND product_id IS NOT NULL AND quantity > 0 AND discount_pct >= 0 AND discount_pct < 100
GROUP BY product_id
HAVING count(DISTINCT discount_pct) > 1
