WITH months AS (
    SELECT region, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM sales GROUP BY region
), series AS (
    SELECT m.region, m.month_start, (coalesce(sum(revenue_ngn), 0) * 100)::HUGEINT AS cents
    FROM months m LEFT JOIN sales s ON s.region IS NOT DISTINCT FROM m.region AND s.month_start = m.month_start
    GROUP BY ALL
)
SELECT s.region, s.month_start, (s.cents::BIGINT * 0.01)::DECIMAL(28, 2) AS revenue_ngn,
       (((s.cents - m.cents) * 100000 // nullif(m.cents, 0))::BIGINT * 0.001)::DECIMAL(28, 2) AS mom_growth_pct,
       (((s.cents - y.cents) * 100000 // nullif(y.cents, 0))::BIGINT * 0.001)::DECIMAL(28, 2) AS yoy_growth_pct
FROM series s
LEFT JOIN series m ON m.region IS NOT DISTINCT FROM s.region AND m.month_start + INTERVAL 1 MONTH = s.month_start
LEFT JOIN series y ON y.region IS NOT DISTINCT FROM s.region AND y.month_start + INTERVAL 1 YEAR = s.month_start
