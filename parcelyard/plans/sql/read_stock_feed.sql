SELECT * RENAME (stock_level AS warehouse_stock) FROM stock_rows
