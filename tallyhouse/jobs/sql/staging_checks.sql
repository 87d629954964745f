WITH declared (model, column_name, rules) AS (
    VALUES ('stage_transactions', 'transaction_id', ['unique', 'not_null']),
           ('stage_transactions', 'product_id', ['not_null', 'relationships']),
           ('stage_transactions', 'salesperson_id', ['not_null', 'relationships']),
           ('stage_transactions', 'transaction_status', ['accepted_values']),
           ('stage_transactions', 'revenue_ngn', ['not_null']),
           ('stage_products', 'product_id', ['unique', 'not_null']),
           ('stage_products', 'category', ['not_null']),
           ('stage_products', 'is_active', ['not_null']),
           ('stage_distributors', 'distributor_id', ['unique', 'not_null']),
           ('stage_distributors', 'region', ['not_null']),
           ('stage_salespersons', 'salesperson_id', ['unique', 'not_null']),
           ('stage_monthly_targets', 'record_id', ['unique', 'not_null']),
           ('stage_monthly_targets', 'salesperson_id', ['not_null', 'relationships']),
           ('stage_monthly_targets', 'achievement_pct', ['not_null']),
           ('stage_calendar', 'date', ['unique', 'not_null'])
), judged AS (
    SELECT *,
           CASE rule
               WHEN 'not_null' THEN
                   (SELECT count(*) FROM check_not_null v WHERE v.model = r.model AND v.column_name = r.column_name)
               WHEN 'relationships' THEN
                   (SELECT count(*) FROM check_relationships v
                    WHERE v.model = r.model AND v.column_name = r.column_name)
               WHEN 'unique' THEN (SELECT count(*) FROM check_unique v WHERE v.model = r.model)
               ELSE (SELECT count(*) FROM check_accepted_values)
           END AS failures
    FROM (SELECT model, column_name, unnest(rules) AS rule FROM declared) r
)
SELECT *, failures = 0 AS passed FROM judged
