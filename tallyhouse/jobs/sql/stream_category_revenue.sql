SELECT category, month_start, count(*) AS sales_rows, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(sum(revenue_ngn), 0)::DECIMAL(28, 2) AS revenue_ngn
FROM sales
WHERE month_start IS NOT NULL
GROUP BY category, month_start
