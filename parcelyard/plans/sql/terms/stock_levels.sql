-- Each SKU's last row in each snapshot.
SELECT *, count(*) OVER (PARTITION BY sku, received_at) AS row_count
FROM stock_rows
QUALIFY row_number() OVER (PARTITION BY sku, received_at ORDER BY file_name DESC, line_no DESC) = 1
