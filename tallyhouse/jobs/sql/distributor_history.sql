WITH lists AS (
    SELECT DISTINCT list_number, delivered_on FROM cleaned_distributor_loads
), states AS (
    FROM cleaned_distributor_loads
    WHERE distributor_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY distributor_id, list_number ORDER BY region, outlet_type, is_active)
), runs AS (
    SELECT distributor_id, region, outlet_type, is_active, min(list_number) AS first_list, max(list_number) AS last_list
    FROM (SELECT *, list_number - row_number() OVER (PARTITION BY distributor_id, region, outlet_type, is_active
                                                     ORDER BY list_number) AS run
          FROM states)
    GROUP BY distributor_id, region, outlet_type, is_active, run
)
SELECT distributor_id, (row_number() OVER (PARTITION BY distributor_id ORDER BY first_list))::INTEGER AS version,
       region, outlet_type, is_active, opening.delivered_on AS valid_from, closing.delivered_on AS valid_to,
       closing.delivered_on IS NULL AS is_current
FROM runs
JOIN lists opening ON opening.list_number = first_list
LEFT JOIN lists closing ON closing.list_number = last_list + 1
