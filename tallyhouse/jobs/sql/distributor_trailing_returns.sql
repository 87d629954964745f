WITH counted AS (
    SELECT DISTINCT distributor_id, transaction_date, count(*) OVER recent AS transactions_90d,
           count(*) FILTER (is_returned) OVER recent AS returns_90d
    FROM stage_transactions
    WHERE distributor_id IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW recent AS (PARTITION BY distributor_id ORDER BY transaction_date RANGE INTERVAL 89 DAYS PRECEDING)
)
SELECT *, ((returns_90d * 100000 // transactions_90d) * 0.001)::DECIMAL(5, 2) AS return_rate_90d_pct,
       (transaction_date - lag(transaction_date) OVER (PARTITION BY distributor_id ORDER BY transaction_date))::INTEGER
           AS days_since_previous
FROM counted
