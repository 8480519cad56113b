WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS order_count
    FROM (
        SELECT DISTINCT order_id, product_id
        FROM goods
        WHERE quantity > 0 AND product_id IS NOT NULL AND NOT is_pseudo
    )
)
SELECT
    a.product_id,
    b.product_id AS partner_id,
    row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INTEGER
        AS partner_rank,
    count(*) AS shared_orders,
    count(*) * (SELECT count(DISTINCT order_id) FROM holdings) / (a.order_count * b.order_count)
        AS lift
FROM holdings a
JOIN holdings b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.order_count, b.order_count
HAVING count(*) >= 2
QUALIFY partner_rank <= 5
