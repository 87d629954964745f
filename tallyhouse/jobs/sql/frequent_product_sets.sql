-- Every subset of a frequent set is frequent, so only frequent sets are extended.
WITH RECURSIVE occurrences (visit, products) AS (
    SELECT visit, [product_id] FROM visit_products
    UNION ALL
    SELECT visit, list_append(products, product_id)
    FROM occurrences JOIN visit_products USING (visit)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id)
            >= (SELECT greatest(3, 0.0005 * max(visit)) FROM visit_products)
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INTEGER AS set_size, count(*) AS visits,
       count(*) / (SELECT max(visit) FROM visit_products) AS support
FROM occurrences
WHERE len(products) > 1
GROUP BY products
