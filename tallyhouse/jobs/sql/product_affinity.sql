WITH reach AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS visits FROM visit_products
)
SELECT a.product_id,
       (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INTEGER AS "position",
       b.product_id AS companion_id, count(*) AS shared_visits, count(*) / a.visits AS confidence,
       count(*) / a.visits / (b.visits / (SELECT max(visit) FROM visit_products)) AS lift
FROM reach a JOIN reach b ON a.visit = b.visit AND a.product_id <> b.product_id
GROUP BY a.product_id, a.visits, b.product_id, b.visits
QUALIFY "position" <= 5
