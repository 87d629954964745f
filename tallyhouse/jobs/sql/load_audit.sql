WITH arriving AS (
    SELECT *, rank() OVER (PARTITION BY table_name, key ORDER BY delivered_on NULLS FIRST) = 1 AS is_new
    FROM (SELECT 'fct_transactions' AS table_name, transaction_id AS key, delivered_on FROM cleaned_transaction_loads
          UNION ALL SELECT 'fct_monthly_targets', record_id, delivered_on FROM cleaned_target_loads)
)
SELECT table_name, delivered_on, count(*) AS incoming_rows,
       count(*) FILTER (NOT is_new) AS already_stored_rows,
       count(*) FILTER (is_new) AS new_rows,
       (sum(new_rows) OVER (PARTITION BY table_name ORDER BY delivered_on NULLS FIRST))::BIGINT AS stored_rows_after
FROM arriving
GROUP BY table_name, delivered_on
