WITH RECURSIVE monthly AS (
    SELECT distributor_id, month_start, coalesce(sum(revenue_ngn), 0)::DOUBLE AS revenue
    FROM sales
    WHERE distributor_id IS NOT NULL AND month_start <= DATE '2024-12-01'
    GROUP BY ALL
), smoothed (distributor_id, month_start, months, level_ngn, trend_ngn) AS (
    SELECT distributor_id, min(month_start), 1, arg_min(revenue, month_start), 0::DOUBLE
    FROM monthly GROUP BY distributor_id
    UNION ALL
    SELECT s.distributor_id, (s.month_start + INTERVAL 1 MONTH)::DATE, months + 1,
           0.5 * coalesce(revenue, 0) + 0.5 * (level_ngn + trend_ngn) AS new_level,
           0.2 * (new_level - level_ngn) + 0.8 * trend_ngn
    FROM smoothed s
    LEFT JOIN monthly m ON m.distributor_id = s.distributor_id AND m.month_start = s.month_start + INTERVAL 1 MONTH
    WHERE s.month_start < DATE '2024-12-01'
)
SELECT * EXCLUDE (month_start) FROM smoothed WHERE month_start = DATE '2024-12-01'
