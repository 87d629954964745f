WITH totals AS (
    SELECT distributor_id, product_id,
           count(*) AS total_transactions,
           count(*) FILTER (is_returned) AS returned_transactions,
           (sum(quantity) FILTER (NOT is_returned))::BIGINT AS total_units_sold,
           (sum(revenue_ngn) FILTER (NOT is_returned))::DECIMAL(28, 2) AS total_revenue_ngn
    FROM stage_transactions
    GROUP BY ALL
)
SELECT *,
       (((total_revenue_ngn * 10000000)::HUGEINT
         // nullif(sum(total_revenue_ngn) OVER (PARTITION BY distributor_id) * 100, 0)::HUGEINT)::BIGINT
        * 0.001)::DECIMAL(28, 2) AS revenue_share_pct
FROM totals
