-- The opening list of distributors and every delivered one, cleaned. list_number counts them from 1.
SELECT * REPLACE (regexp_replace(region, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS region),
       dense_rank() OVER (ORDER BY delivered_on NULLS FIRST) AS list_number
FROM (FROM sheet_distributors UNION ALL BY NAME FROM daily_distributors)
