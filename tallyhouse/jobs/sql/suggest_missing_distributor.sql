SELECT transaction_id, t.transaction_date, salesperson_id, best.distributor_id AS suggested_distributor_id,
       best.transaction_date AS evidence_date, coalesce(best.lines, 0) AS evidence_rows
FROM (FROM sheet_transactions WHERE distributor_id IS NULL) t
LEFT JOIN LATERAL (
    SELECT e.distributor_id, e.transaction_date, count(*) AS lines
    FROM sheet_transactions e
    WHERE e.salesperson_id = t.salesperson_id AND e.transaction_date <= t.transaction_date
      AND e.distributor_id IS NOT NULL
    GROUP BY ALL
    ORDER BY 2 DESC, 3 DESC, 1
    LIMIT 1
) best ON true
