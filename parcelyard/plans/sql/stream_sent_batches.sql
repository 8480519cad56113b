SELECT
    order_id,
    count(DISTINCT file_name) AS confirmed_files,
    min(r.written_at) AS first_listed_at,
    (SELECT count(*) FROM order_lines l WHERE l.order_id = b.order_id) AS sent_lines
FROM batch_orders b
JOIN order_batches r USING (file_name)
WHERE r.folder = 'remote' AND order_id <> ''
GROUP BY order_id
