WITH published (layer, model, column_count, row_count, sums) AS (
    SELECT 'staging', 'stage_transactions', 19, count(*), sum(list_sum([*COLUMNS('_ngn$')])) FROM stage_transactions
    UNION ALL SELECT 'staging', 'stage_products', 8, count(*), sum(list_sum([*COLUMNS('_ngn$')])) FROM stage_products
    UNION ALL SELECT 'staging', 'stage_distributors', 8, count(*), 0 FROM stage_distributors
    UNION ALL SELECT 'staging', 'stage_salespersons', 7, count(*), sum(monthly_target_ngn) FROM stage_salespersons
    UNION ALL SELECT 'staging', 'stage_monthly_targets', 10, count(*), sum(list_sum([*COLUMNS('_ngn$')]))
              FROM stage_monthly_targets
    UNION ALL SELECT 'staging', 'stage_calendar', 9, count(*), 0 FROM stage_calendar
    UNION ALL SELECT 'marts', 'sales_performance', 14, count(*), sum(list_sum([*COLUMNS('_ngn$')]))
              FROM sales_performance
    UNION ALL SELECT 'marts', 'distributor_summary', 11, count(*), sum(list_sum([*COLUMNS('_ngn$')]))
              FROM distributor_summary
    UNION ALL SELECT 'marts', 'product_summary', 8, count(*), sum(list_sum([*COLUMNS('_ngn$')])) FROM product_summary
    UNION ALL SELECT 'gold', 'top_products', 6, count(*), sum(total_revenue_ngn) FROM top_products
    UNION ALL SELECT 'gold', 'region_mom_growth', 5, count(*), sum(list_sum([*COLUMNS('_ngn$')])) FROM region_mom_growth
    UNION ALL SELECT 'gold', 'salesperson_achievement', 10, count(*), sum(list_sum([*COLUMNS('_ngn$')]))
              FROM salesperson_achievement
    UNION ALL SELECT 'gold', 'distributor_return_rate', 7, count(*), 0 FROM distributor_return_rate
    UNION ALL SELECT 'gold', 'rolling_category_revenue', 5, count(*), sum(list_sum([*COLUMNS('_ngn$')]))
              FROM rolling_category_revenue
)
SELECT layer, model, if(layer = 'gold', 'view', 'table') AS kind, row_count, column_count,
       coalesce(sums, 0)::DECIMAL(28, 2) AS control_total_ngn
FROM published
