SELECT date_trunc('month', transaction_date)::DATE AS month_start, product_id,
       coalesce(sum(revenue_ngn) FILTER (delivered_on IS NULL), 0)::DECIMAL(28, 2) AS revenue_before_ngn,
       count(delivered_on) AS appended_sales,
       coalesce(sum(revenue_ngn), 0)::DECIMAL(28, 2) AS revenue_after_ngn
FROM stored_transactions
WHERE NOT is_returned AND transaction_date IS NOT NULL
GROUP BY ALL
