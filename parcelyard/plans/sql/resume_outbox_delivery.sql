SELECT
    f.file_name,
    CASE
        WHEN NOT f.is_readable THEN 'quarantined'
        WHEN f.file_name IN (SELECT file_name FROM order_batches WHERE folder = 'remote')
            THEN 'already_delivered'
        ELSE 'uploaded'
    END AS action,
    count(DISTINCT o.order_id) AS order_count,
    count(DISTINCT o.order_id) - count(DISTINCT l.order_id) AS unknown_orders,
    count(DISTINCT l.line_id) FILTER (l.is_sent IS NOT TRUE) AS lines_newly_sent
FROM batch_files f
LEFT JOIN batch_orders o ON o.folder = f.folder AND o.file_name = f.file_name AND o.order_id <> ''
LEFT JOIN order_lines l ON l.order_id = o.order_id
WHERE f.folder = 'outbox'
GROUP BY f.file_name, f.is_readable
