SELECT record_id, salesperson_id, year, month, make_date(year, month, 1) AS month_start_date, region,
       COLUMNS('_ngn$')::VARCHAR::DECIMAL(18, 2),
       achievement_pct::VARCHAR::DECIMAL(8, 2) AS achievement_pct
FROM clean_monthly_targets
