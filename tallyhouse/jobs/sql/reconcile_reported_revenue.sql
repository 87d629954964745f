WITH reported AS (
    SELECT salesperson_id, month_start_date AS month_start, count(*) AS records, sum(actual_revenue_ngn) AS claimed
    FROM stage_monthly_targets GROUP BY ALL
), sold AS (
    SELECT salesperson_id, month_start, count(*) AS lines, sum(revenue_ngn) AS shown FROM sales GROUP BY ALL
)
SELECT salesperson_id, month_start,
       coalesce(records, 0) AS target_rows, coalesce(claimed, 0)::DECIMAL(28, 2) AS reported_revenue_ngn,
       coalesce(lines, 0) AS sales_rows, coalesce(shown, 0)::DECIMAL(28, 2) AS verified_revenue_ngn,
       (reported_revenue_ngn - verified_revenue_ngn)::DECIMAL(28, 2) AS difference_ngn
FROM reported FULL JOIN sold USING (salesperson_id, month_start)
WHERE salesperson_id IS NOT NULL AND month_start IS NOT NULL
