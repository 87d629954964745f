-- The rows that are stored only with the delivery of 2025-01-03, and those that are stored only without it.
WITH arriving AS (
    SELECT 'fct_transactions' AS table_name, transaction_id AS row_key, delivered_on, revenue_ngn AS amount_ngn
    FROM staged_transaction_loads
    UNION ALL
    SELECT 'fct_monthly_targets', record_id, delivered_on, actual_revenue_ngn::VARCHAR::DECIMAL(18, 2)
    FROM cleaned_target_loads
), with_it AS (
    FROM arriving QUALIFY rank() OVER (PARTITION BY table_name, row_key ORDER BY delivered_on NULLS FIRST) = 1
), without_it AS (
    FROM arriving WHERE delivered_on IS DISTINCT FROM DATE '2025-01-03'
    QUALIFY rank() OVER (PARTITION BY table_name, row_key ORDER BY delivered_on NULLS FIRST) = 1
)
SELECT table_name, 'removed' AS change, * EXCLUDE (table_name) FROM (FROM with_it EXCEPT ALL FROM without_it)
UNION ALL
SELECT table_name, 'admitted', * EXCLUDE (table_name) FROM (FROM without_it EXCEPT ALL FROM with_it)
