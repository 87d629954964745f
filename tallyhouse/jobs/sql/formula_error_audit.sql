WITH derived AS (
    SELECT *,
           round_even(quantity * unit_price_ngn * discount_pct / 100 * 100, 0) / 100 AS given,
           round_even((quantity * unit_price_ngn - given) * 100, 0) / 100 AS earned,
           round_even((earned - cogs_ngn) * 100, 0) / 100 AS kept
    FROM (SELECT transaction_id, quantity, nullif(COLUMNS('_ngn$|_pct$')::VARCHAR, 'nan')::DOUBLE
          FROM sheet_transactions)
)
SELECT *, round_even((sheet_value - derived_value) * 100, 0) / 100 AS difference
FROM (SELECT transaction_id,
             unnest(['discount_amount_ngn', 'revenue_ngn', 'gross_profit_ngn']) AS column_name,
             unnest([discount_amount_ngn, revenue_ngn, gross_profit_ngn]) AS sheet_value,
             unnest([given, earned, kept]) AS derived_value
      FROM derived)
WHERE abs(difference) > 2 OR (sheet_value IS NULL) <> (derived_value IS NULL)
