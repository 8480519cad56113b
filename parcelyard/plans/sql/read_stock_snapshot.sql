SELECT sku, stock_level AS warehouse_stock, physical_stock, row_count
FROM stock_levels
WHERE received_at = (SELECT max(received_at) FROM stock_feed)
