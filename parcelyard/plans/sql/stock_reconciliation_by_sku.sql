SELECT
    sku, product_id, warehouse_stock, shop_stock,
    coalesce(units, 0)::BIGINT AS pending,
    coalesce(warehouse_stock, 0) - coalesce(shop_stock, 0) - pending AS gap,
    CASE
        WHEN product_id IS NULL THEN 'unknown_sku'
        WHEN row_count IS NULL THEN 'not_at_warehouse'
        WHEN gap < 0 THEN 'short'
        WHEN gap > 0 THEN 'surplus'
        ELSE 'ok'
    END AS status
FROM read_stock_snapshot
FULL JOIN (
    SELECT stock_sku AS sku, product_id, shop_stock
    FROM items
    WHERE stock_sku NOT IN ('', '0') AND is_digital IS DISTINCT FROM 'yes'
    QUALIFY row_number() OVER (PARTITION BY stock_sku ORDER BY product_id DESC, row_id DESC) = 1
) USING (sku)
LEFT JOIN (SELECT sku, sum(quantity) AS units FROM pending_goods GROUP BY sku) USING (sku)
