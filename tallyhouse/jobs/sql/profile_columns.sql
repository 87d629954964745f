WITH measured AS (
    SELECT 'sheet_transactions' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM sheet_transactions) ON COLUMNS(*))
    UNION ALL SELECT 'sheet_products', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM sheet_products) ON COLUMNS(*))
    UNION ALL SELECT 'sheet_distributors', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM sheet_distributors) ON COLUMNS(*))
    UNION ALL SELECT 'sheet_salespersons', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM sheet_salespersons) ON COLUMNS(*))
    UNION ALL SELECT 'sheet_monthly_targets', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM sheet_monthly_targets) ON COLUMNS(*))
    UNION ALL SELECT 'sheet_calendar', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM sheet_calendar) ON COLUMNS(*))
), cells AS (
    -- The columns that hold doubles are those of amounts and percentages.
    SELECT table_name, name,
           if(regexp_matches(name, '_ngn$|_pct$'),
              [(nullif(try_cast(cell AS DOUBLE), 'NaN') + 0)::VARCHAR FOR cell IN value],
              value) AS contents
    FROM measured
)
SELECT table_name, name AS column_name, len(contents) AS row_count,
       (count(*) OVER (PARTITION BY table_name))::INTEGER AS column_count,
       len(contents) - list_count(contents) AS missing_count,
       list_unique(contents)::BIGINT AS distinct_count
FROM cells
