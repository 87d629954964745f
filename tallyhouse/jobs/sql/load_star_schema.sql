SELECT t.table_name, load_mode, count(r.table_name) AS row_count, count(DISTINCT key) AS distinct_keys,
       coalesce(sum(amount::DECIMAL(38, 4)), 0)::DOUBLE AS control_total_ngn, 0::BIGINT AS rerun_added
FROM raw_tables t LEFT JOIN raw_rows r ON r.table_name = t.table_name AND delivered_on IS NULL
GROUP BY t.table_name, load_mode
