WITH flags AS (
    SELECT 'stage_transactions' AS model, transaction_id AS row_key,
           COLUMNS(['transaction_id', 'product_id', 'salesperson_id', 'revenue_ngn']) IS NULL
    FROM stage_transactions
    UNION ALL BY NAME
    SELECT 'stage_products' AS model, product_id AS row_key, COLUMNS(['product_id', 'category', 'is_active']) IS NULL
    FROM stage_products
    UNION ALL BY NAME
    SELECT 'stage_distributors' AS model, distributor_id AS row_key, COLUMNS(['distributor_id', 'region']) IS NULL
    FROM stage_distributors
    UNION ALL BY NAME
    SELECT 'stage_salespersons' AS model, salesperson_id AS row_key, COLUMNS(['salesperson_id']) IS NULL
    FROM stage_salespersons
    UNION ALL BY NAME
    SELECT 'stage_monthly_targets' AS model, record_id AS row_key,
           COLUMNS(['record_id', 'salesperson_id', 'achievement_pct']) IS NULL
    FROM stage_monthly_targets
    UNION ALL BY NAME
    SELECT 'stage_calendar' AS model, date::VARCHAR AS row_key, COLUMNS(['date']) IS NULL
    FROM stage_calendar
)
SELECT model, column_name, row_key
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (model, row_key)) INTO NAME column_name VALUE is_null)
WHERE is_null
