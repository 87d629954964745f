SELECT region, window_start, count(*) AS transactions, count(*) FILTER (is_returned) AS returned_transactions,
       ((returned_transactions * 100000 // transactions) * 0.001)::DECIMAL(5, 2) AS return_rate_pct
FROM (SELECT region, is_returned, transaction_date - unnest(range(7))::INTEGER AS window_start
      FROM described_transactions
      WHERE distributor_id IS NOT NULL AND transaction_date IS NOT NULL)
GROUP BY region, window_start
