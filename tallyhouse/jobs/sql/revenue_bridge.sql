WITH yearly AS (
    SELECT category, product_id,
           coalesce(sum(quantity) FILTER (year(month_start) = 2023), 0) AS units_0,
           coalesce(sum(quantity) FILTER (year(month_start) = 2024), 0) AS units_1,
           coalesce(sum(revenue_ngn) FILTER (year(month_start) = 2023), 0) AS net_0,
           coalesce(sum(revenue_ngn) FILTER (year(month_start) = 2024), 0) AS net_1,
           sum(revenue_ngn + discount_amount_ngn) FILTER (year(month_start) = 2023) AS gross_0,
           sum(revenue_ngn + discount_amount_ngn) FILTER (year(month_start) = 2024) AS gross_1,
           units_0 > 0 AND units_1 > 0 AS comparable,
           (((gross_0 * 1000)::HUGEINT * (units_1 - units_0) // nullif(units_0, 0))::BIGINT * 0.001)::DECIMAL(28, 2)
               AS volume
    FROM sales
    WHERE year(month_start) IN (2023, 2024) AND revenue_ngn IS NOT NULL
    GROUP BY category, product_id
)
SELECT category, sum(net_0)::DECIMAL(28, 2) AS prior_revenue_ngn,
       sum(if(comparable, volume, 0))::DECIMAL(28, 2) AS volume_effect_ngn,
       sum(if(comparable, gross_1 - gross_0 - volume, 0))::DECIMAL(28, 2) AS price_effect_ngn,
       sum(if(comparable, (gross_0 - net_0) - (gross_1 - net_1), 0))::DECIMAL(28, 2) AS discount_effect_ngn,
       sum(if(comparable, 0, net_1 - net_0))::DECIMAL(28, 2) AS range_effect_ngn,
       sum(net_1)::DECIMAL(28, 2) AS revenue_ngn
FROM yearly
GROUP BY category
