SELECT
    product_id,
    coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(DISTINCT order_id) AS order_count
FROM pending_goods
GROUP BY product_id
