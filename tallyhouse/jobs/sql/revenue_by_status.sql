SELECT month_start, payment_method, delivery_status, count(*) AS transactions,
       coalesce(sum(revenue_ngn) FILTER (transaction_status = 'Completed'), 0)::DECIMAL(28, 2) AS completed_ngn,
       coalesce(sum(revenue_ngn) FILTER (transaction_status = 'Pending'), 0)::DECIMAL(28, 2) AS pending_ngn,
       coalesce(sum(revenue_ngn) FILTER (is_returned), 0)::DECIMAL(28, 2) AS returned_ngn,
       (coalesce(sum(revenue_ngn), 0) - completed_ngn - pending_ngn - returned_ngn)::DECIMAL(28, 2) AS other_ngn
FROM described_transactions
GROUP BY month_start, payment_method, delivery_status
