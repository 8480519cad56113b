WITH last_export AS (
    SELECT * FROM batch_orders
    WHERE order_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY written_at DESC, file_name DESC, folder DESC, order_position DESC
    ) = 1
)
SELECT
    order_id, sku,
    sum(exported)::BIGINT AS exported_quantity, sum(present)::BIGINT AS current_quantity
FROM (
    SELECT order_id, sku, quantity AS exported, 0 AS present
    FROM last_export JOIN batch_products USING (folder, file_name, order_position)
    UNION ALL
    SELECT order_id, coalesce(sku, ''), 0, coalesce(quantity, 0)
    FROM last_export JOIN goods USING (order_id)
)
GROUP BY ALL
HAVING sum(exported) <> sum(present)
