WITH goals AS (
    SELECT salesperson_id, month_start_date, max(target_revenue_ngn) AS target_revenue_ngn
    FROM stage_monthly_targets
    WHERE salesperson_id IS NOT NULL AND month_start_date IS NOT NULL AND target_revenue_ngn > 0
    GROUP BY ALL
), progress AS (
    SELECT salesperson_id, month_start AS month_start_date, transaction_date, revenue_ngn,
           sum(revenue_ngn) OVER (PARTITION BY salesperson_id, month_start ORDER BY transaction_date) AS by_day_end
    FROM sales
)
SELECT salesperson_id, month_start_date, target_revenue_ngn,
       coalesce(sum(revenue_ngn), 0)::DECIMAL(28, 2) AS revenue_to_date_ngn,
       min(transaction_date) FILTER (by_day_end >= target_revenue_ngn) AS reached_on
FROM goals LEFT JOIN progress USING (salesperson_id, month_start_date)
GROUP BY salesperson_id, month_start_date, target_revenue_ngn
