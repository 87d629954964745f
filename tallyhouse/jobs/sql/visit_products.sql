-- The distinct products of every visit.
SELECT DISTINCT dense_rank() OVER (ORDER BY distributor_id, salesperson_id, transaction_date) AS visit, product_id
FROM sales
WHERE COLUMNS(['distributor_id', 'salesperson_id', 'transaction_date', 'product_id']) IS NOT NULL
