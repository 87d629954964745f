WITH listed AS (
    FROM sheet_calendar WHERE date IS NOT NULL
), problems (date, problem) AS (
    SELECT *, 'missing'
    FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE FROM listed
          UNION SELECT transaction_date FROM sheet_transactions WHERE transaction_date IS NOT NULL
          EXCEPT SELECT date FROM listed)
    UNION SELECT date, 'repeated' FROM listed GROUP BY date HAVING count(*) > 1
    UNION SELECT date, 'year' FROM listed WHERE year IS DISTINCT FROM year(date)
    UNION SELECT date, 'quarter' FROM listed WHERE quarter IS DISTINCT FROM quarter(date)
    UNION SELECT date, 'month' FROM listed WHERE month IS DISTINCT FROM month(date)
    UNION SELECT date, 'is_weekend' FROM listed WHERE is_weekend IS DISTINCT FROM (isodow(date) > 5)
    UNION SELECT date, 'is_month_end' FROM listed WHERE is_month_end IS DISTINCT FROM (date = last_day(date))
)
SELECT *, (SELECT count(*) FROM sheet_transactions WHERE transaction_date = date) AS transactions FROM problems
