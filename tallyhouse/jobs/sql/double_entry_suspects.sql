SELECT * EXCLUDE (transaction_id), count(DISTINCT transaction_id) AS id_count, count(*) AS row_count,
       min(transaction_id) AS first_id, max(transaction_id) AS last_id
FROM (SELECT transaction_id, transaction_date, distributor_id, salesperson_id, product_id, quantity, unit_price_ngn,
             discount_pct
      FROM clean_transactions)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
HAVING id_count > 1
