-- Going through text rounds the shortest decimal form of each double.
SELECT * REPLACE (
    unit_price_ngn::VARCHAR::DECIMAL(18, 2) AS unit_price_ngn,
    discount_pct::VARCHAR::DECIMAL(5, 2) AS discount_pct,
    discount_amount_ngn::VARCHAR::DECIMAL(18, 2) AS discount_amount_ngn,
    revenue_ngn::VARCHAR::DECIMAL(18, 2) AS revenue_ngn,
    cogs_ngn::VARCHAR::DECIMAL(18, 2) AS cogs_ngn,
    gross_profit_ngn::VARCHAR::DECIMAL(18, 2) AS gross_profit_ngn)
FROM cleaned_transaction_loads
