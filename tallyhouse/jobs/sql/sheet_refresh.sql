FROM staging_checks UNION ALL FROM report_checks
