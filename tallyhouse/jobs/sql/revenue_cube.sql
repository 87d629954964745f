SELECT grouping(region, category, quarter_start)::INTEGER AS rolled_up, region, category, quarter_start,
       count(*) AS transactions, count(*) FILTER (is_returned) AS returned_transactions,
       count(DISTINCT distributor_id) AS distributors,
       coalesce(sum(revenue_ngn) FILTER (NOT is_returned), 0)::DECIMAL(28, 2) AS revenue_ngn,
       coalesce(sum(gross_profit_ngn) FILTER (NOT is_returned), 0)::DECIMAL(28, 2) AS gross_profit_ngn
FROM described_transactions
GROUP BY CUBE (region, category, quarter_start)
HAVING count(*) > 0
