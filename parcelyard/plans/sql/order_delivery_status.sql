SELECT
    order_id,
    count(DISTINCT b.file_name) AS batch_count,
    count(DISTINCT r.file_name) AS delivered_batches,
    CASE count(DISTINCT r.file_name)
        WHEN 0 THEN 'undelivered' WHEN 1 THEN 'delivered' ELSE 'delivered_repeatedly'
    END AS status,
    min(b.written_at) AS first_written_at,
    (SELECT bool_and(is_sent IS TRUE) FROM order_lines l WHERE l.order_id = b.order_id)
        AS flagged_sent
FROM batch_orders b
LEFT JOIN order_batches r ON r.file_name = b.file_name AND r.folder = 'remote'
WHERE order_id <> ''
GROUP BY order_id
