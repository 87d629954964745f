-- The opening sheet and every delivery of targets, cleaned.
WITH typed AS (
    SELECT * REPLACE (nullif(target_revenue_ngn::VARCHAR, 'nan')::DOUBLE AS target_revenue_ngn,
                      nullif(actual_revenue_ngn::VARCHAR, 'nan')::DOUBLE AS actual_revenue_ngn)
    FROM (FROM sheet_monthly_targets UNION ALL BY NAME FROM daily_monthly_targets)
)
SELECT * REPLACE (
    if(target_revenue_ngn > 0, round_even(actual_revenue_ngn / target_revenue_ngn * 100 * 100, 0) / 100, NULL)
        AS achievement_pct)
FROM typed
