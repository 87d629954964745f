-- The opening sheet and every delivery of transactions, cleaned. load_order puts the sheet first.
WITH typed AS (
    SELECT * REPLACE (
        nullif(unit_price_ngn::VARCHAR, 'nan')::DOUBLE AS unit_price_ngn,
        nullif(discount_pct::VARCHAR, 'nan')::DOUBLE AS discount_pct,
        nullif(cogs_ngn::VARCHAR, 'nan')::DOUBLE AS cogs_ngn,
        regexp_replace(transaction_status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS transaction_status,
        coalesce(notes, '') AS notes)
    FROM (FROM sheet_transactions UNION ALL BY NAME FROM daily_transactions)
), derived AS (
    SELECT *,
           round_even(quantity * unit_price_ngn * discount_pct / 100 * 100, 0) / 100 AS given,
           round_even((quantity * unit_price_ngn - given) * 100, 0) / 100 AS earned,
           round_even((earned - cogs_ngn) * 100, 0) / 100 AS kept,
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(transaction_status, '\pL+|\PL+')] AS runs,
           if(transaction_status = '', '', array_to_string(runs, '')) AS status
    FROM typed
)
SELECT * EXCLUDE (given, earned, kept, runs, status, delivered_on)
         REPLACE (given AS discount_amount_ngn, earned AS revenue_ngn, kept AS gross_profit_ngn,
                  status AS transaction_status),
       distributor_id IS NULL AS has_missing_distributor,
       status IS NOT DISTINCT FROM 'Returned' AS is_returned,
       delivered_on,
       coalesce(delivered_on, '-infinity') AS load_order
FROM derived
