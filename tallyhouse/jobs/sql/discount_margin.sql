WITH totals AS (
    SELECT category, discount_pct, count(*) AS sales_rows, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
           coalesce(sum(discount_amount_ngn), 0)::DECIMAL(28, 2) AS discount_ngn,
           coalesce(sum(revenue_ngn), 0)::DECIMAL(28, 2) AS revenue_ngn,
           coalesce(sum(gross_profit_ngn), 0)::DECIMAL(28, 2) AS gross_profit_ngn,
           count(*) FILTER (sales.gross_profit_ngn < 0) AS below_cost_rows
    FROM sales
    GROUP BY category, discount_pct
)
SELECT *, (((gross_profit_ngn * 10000000)::HUGEINT // nullif(revenue_ngn * 100, 0)::HUGEINT)::BIGINT
           * 0.001)::DECIMAL(28, 2) AS gross_margin_pct
FROM totals
