WITH nulls AS (
    SELECT 'top_products' AS model, count(*) - count(COLUMNS(['product_id', 'total_revenue_ngn'])) FROM top_products
    UNION ALL BY NAME
    SELECT 'region_mom_growth' AS model, count(*) - count(COLUMNS(['region', 'mom_growth_pct'])) FROM region_mom_growth
    UNION ALL BY NAME
    SELECT 'salesperson_achievement' AS model, count(*) - count(COLUMNS(['salesperson_id', 'avg_achievement_pct']))
    FROM salesperson_achievement
    UNION ALL BY NAME
    SELECT 'distributor_return_rate' AS model, count(*) - count(COLUMNS(['distributor_id', 'return_rate_pct']))
    FROM distributor_return_rate
    UNION ALL BY NAME
    SELECT 'rolling_category_revenue' AS model,
           count(*) - count(COLUMNS(['category', 'month_start', 'rolling_3m_revenue_ngn']))
    FROM rolling_category_revenue
    UNION ALL BY NAME
    SELECT 'sales_performance' AS model,
           count(*) - count(COLUMNS(['salesperson_id', 'month_start_date', 'achievement_pct', 'target_revenue_ngn']))
    FROM sales_performance
    UNION ALL BY NAME
    SELECT 'distributor_summary' AS model, count(*) - count(COLUMNS(['return_rate_pct'])) FROM distributor_summary
)
SELECT model, column_name, 'not_null' AS rule, failures, failures = 0 AS passed
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
UNION ALL
SELECT 'salesperson_achievement', 'salesperson_id', 'unique', count(*), count(*) = 0
FROM (SELECT 1 FROM salesperson_achievement GROUP BY salesperson_id HAVING count(salesperson_id) > 1)
