SELECT
    sku, i.product_id, warehouse_stock, shop_stock, p.quantity AS pending,
    CASE
        WHEN i.product_id IS NULL THEN 'unknown_sku'
        WHEN coalesce(shop_stock, 0) + coalesce(p.quantity, 0) <> coalesce(warehouse_stock, 0)
            THEN 'mismatch'
        ELSE 'ok'
    END AS status
FROM read_stock_snapshot
FULL JOIN (
    SELECT stock_sku AS sku, product_id, shop_stock
    FROM items
    WHERE items.sku IN (SELECT sku FROM read_stock_snapshot)
        OR variant_sku IN (SELECT sku FROM read_stock_snapshot)
    QUALIFY row_number() OVER (PARTITION BY stock_sku ORDER BY product_id DESC, row_id DESC) = 1
) i USING (sku)
LEFT JOIN pending_demand p ON p.product_id = i.product_id
