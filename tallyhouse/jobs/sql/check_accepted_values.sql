WITH spelled AS (
    SELECT transaction_status AS spelling,
           regexp_replace(spelling, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped,
           [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(stripped, '\pL+|\PL+')] AS runs,
           if(stripped = '', '', array_to_string(runs, '')) AS status
    FROM sheet_transactions
)
SELECT status AS transaction_status, count(*) AS row_count, count(DISTINCT spelling) AS spellings
FROM spelled
WHERE status NOT IN ('Completed', 'Returned', 'Pending')
GROUP BY status
