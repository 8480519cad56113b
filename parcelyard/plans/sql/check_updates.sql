WITH still_pending AS (
    SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM pending_goods
    ANTI JOIN read_tracking_feed ON client_reference = order_id
    GROUP BY product_id
)
SELECT
    (SELECT max(received_at)::DATE FROM stock_feed) AS run_date,
    sku,
    CASE WHEN product_id IS NULL THEN 'unknown_sku' ELSE 'mismatch' END AS reason,
    CASE WHEN product_id IS NOT NULL THEN m.warehouse_stock END AS warehouse_stock,
    shop_stock,
    quantity AS pending,
    'https://shop.example/products/edit/' || product_id || '/' AS product_link
FROM stock_manifest m
LEFT JOIN still_pending USING (product_id)
WHERE product_id IS NULL
    OR coalesce(shop_stock, 0) + coalesce(quantity, 0) <> coalesce(m.warehouse_stock, 0)
