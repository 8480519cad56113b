SELECT product_id, row_id AS variant_row_id, i.sku AS product_sku, stock_sku AS sku, shop_stock
FROM items i
WHERE i.sku IN (SELECT sku FROM read_stock_snapshot)
    OR variant_sku IN (SELECT sku FROM read_stock_snapshot)
