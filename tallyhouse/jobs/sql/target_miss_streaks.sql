WITH missed AS (
    SELECT *, lag(month_start_date) OVER (PARTITION BY salesperson_id ORDER BY month_start_date) + INTERVAL 1 MONTH
              IS DISTINCT FROM month_start_date AS starts_run
    FROM effective_targets
    WHERE actual_revenue_ngn < target_revenue_ngn
)
SELECT salesperson_id, min(month_start_date) AS first_month, max(month_start_date) AS last_month,
       count(*)::INTEGER AS months, sum(target_revenue_ngn - actual_revenue_ngn)::DECIMAL(28, 2) AS shortfall_ngn
FROM (SELECT *, sum(starts_run::INTEGER) OVER (PARTITION BY salesperson_id ORDER BY month_start_date) AS run
      FROM missed)
GROUP BY salesperson_id, run
HAVING count(*) >= 3
