SELECT order_id, file_name, min(written_at) AS written_at
FROM batch_orders
WHERE order_id <> '' AND file_name IN (SELECT file_name FROM order_batches WHERE folder = 'remote')
GROUP BY ALL
