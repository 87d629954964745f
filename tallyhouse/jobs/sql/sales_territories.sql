WITH RECURSIVE links AS (
    SELECT DISTINCT salesperson_id, distributor_id FROM sheet_transactions
    WHERE salesperson_id IS NOT NULL AND distributor_id IS NOT NULL
), colleagues AS (
    SELECT DISTINCT a.salesperson_id, b.salesperson_id AS colleague FROM links a JOIN links b USING (distributor_id)
), reachable (origin, salesperson_id) AS (
    SELECT DISTINCT salesperson_id, salesperson_id FROM links
    UNION
    SELECT origin, colleague FROM reachable JOIN colleagues USING (salesperson_id) WHERE colleague > origin
), members AS (
    SELECT salesperson_id, min(origin) AS territory_id FROM reachable GROUP BY salesperson_id
)
SELECT DISTINCT salesperson_id, territory_id,
       count(DISTINCT salesperson_id) OVER (PARTITION BY territory_id) AS salespersons,
       count(DISTINCT distributor_id) OVER (PARTITION BY territory_id) AS distributors
FROM members JOIN links USING (salesperson_id)
