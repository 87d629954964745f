-- The one complete target that counts for a salesperson and month.
FROM stage_monthly_targets
WHERE salesperson_id IS NOT NULL AND month_start_date IS NOT NULL
  AND actual_revenue_ngn IS NOT NULL AND target_revenue_ngn > 0
QUALIFY 1 = row_number() OVER (PARTITION BY salesperson_id, month_start_date
                               ORDER BY record_id DESC NULLS LAST, actual_revenue_ngn DESC, target_revenue_ngn DESC)
