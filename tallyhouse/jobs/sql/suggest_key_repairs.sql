WITH listed (column_name, id) AS (
    SELECT 'product_id', product_id FROM stage_products
    UNION SELECT 'distributor_id', distributor_id FROM stage_distributors
    UNION SELECT 'salesperson_id', salesperson_id FROM stage_salespersons
), typed AS (
    SELECT column_name, id, count(*) AS transactions,
           coalesce(sum(revenue_ngn) FILTER (NOT is_returned), 0)::DECIMAL(28, 2) AS sales_revenue_ngn
    FROM (UNPIVOT stage_transactions ON product_id, distributor_id, salesperson_id INTO NAME column_name VALUE id)
    ANTI JOIN listed USING (column_name, id)
    GROUP BY ALL
)
SELECT column_name, typed.id AS typed_id, min(listed.id) AS suggested_id, transactions, sales_revenue_ngn
FROM typed JOIN listed USING (column_name)
WHERE lower(regexp_replace(typed.id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
    = lower(regexp_replace(listed.id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
GROUP BY ALL
HAVING count(*) = 1
