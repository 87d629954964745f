SELECT *, unit_price_ngn / median_price_ngn AS price_ratio
FROM (SELECT transaction_id, transaction_date, product_id, unit_price_ngn,
             median(unit_price_ngn) OVER (PARTITION BY product_id, date_trunc('month', transaction_date))
                 AS median_price_ngn
      FROM sheet_transactions
      WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL AND isfinite(unit_price_ngn) AND unit_price_ngn > 0)
WHERE unit_price_ngn NOT BETWEEN median_price_ngn / 2 AND median_price_ngn * 2
