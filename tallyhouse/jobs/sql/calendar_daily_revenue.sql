WITH grid AS (
    SELECT date, coalesce(bool_or(is_weekend), false) AS is_weekend,
           unnest((SELECT list_distinct(list(category))
                   FROM (SELECT min(category) AS category FROM stage_products
                         WHERE product_id IS NOT NULL GROUP BY product_id))) AS category
    FROM stage_calendar
    WHERE date IS NOT NULL
    GROUP BY date
), daily AS (
    SELECT date, g.category, is_weekend, count(transaction_date) AS sales_rows,
           coalesce(sum(revenue_ngn), 0)::DECIMAL(28, 2) AS revenue_ngn
    FROM grid g LEFT JOIN sales s ON s.category = g.category AND transaction_date = date
    GROUP BY ALL
)
SELECT *, (sum(revenue_ngn) OVER (PARTITION BY category, year(date), month(date) ORDER BY date))::DECIMAL(28, 2)
              AS month_to_date_ngn
FROM daily
