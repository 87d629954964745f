WITH ranked AS (
    SELECT distributor_id, sum(revenue_ngn)::DECIMAL(28, 2) AS total_revenue_ngn,
           row_number() OVER best_first AS "position",
           (sum(sum(revenue_ngn)) OVER best_first)::DECIMAL(28, 2) AS cumulative_revenue_ngn
    FROM sales
    WHERE distributor_id IS NOT NULL AND revenue_ngn IS NOT NULL
    GROUP BY distributor_id
    WINDOW best_first AS (ORDER BY sum(revenue_ngn) DESC, distributor_id)
)
SELECT *, (((cumulative_revenue_ngn * 10000000)::HUGEINT // nullif(sum(total_revenue_ngn) OVER () * 100, 0)::HUGEINT)
           ::BIGINT * 0.001)::DECIMAL(28, 2) AS cumulative_share_pct
FROM ranked
