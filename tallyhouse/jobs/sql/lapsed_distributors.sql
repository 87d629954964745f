SELECT distributor_id, max(transaction_date) AS last_sale_on, count(DISTINCT transaction_date) AS trading_days,
       (last_sale_on - min(transaction_date)) / nullif(trading_days - 1, 0) AS usual_gap_days,
       (DATE '2024-12-31' - last_sale_on)::INTEGER AS silent_days,
       coalesce(sum(revenue_ngn), 0)::DECIMAL(28, 2) AS revenue_ngn,
       (SELECT bool_or(is_active) FROM stage_distributors d WHERE d.distributor_id = s.distributor_id) AS listed_active
FROM sales s
WHERE distributor_id IS NOT NULL AND transaction_date <= DATE '2024-12-31'
GROUP BY distributor_id
HAVING trading_days >= 5 AND silent_days >= 30 AND silent_days > 4 * usual_gap_days
