-- The goods lines that take stock, with when their order was placed and their SKU's supply.
SELECT line_id, order_id, sku, quantity, placed_at, greatest(warehouse_stock, 0) AS supply
FROM goods
JOIN order_times USING (order_id)
LEFT JOIN read_stock_snapshot USING (sku)
WHERE quantity > 0 AND sku NOT IN ('', '0') AND is_digital IS DISTINCT FROM 'yes'
