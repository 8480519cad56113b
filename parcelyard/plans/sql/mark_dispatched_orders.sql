SELECT
    line_id, order_id, is_approved, is_exported, is_sent,
    CASE WHEN client_reference IS NULL THEN l.is_dispatched ELSE true END AS is_dispatched,
    client_reference IS NOT NULL AND l.is_dispatched IS NOT TRUE AS changed
FROM order_lines l
LEFT JOIN (SELECT DISTINCT client_reference FROM read_tracking_feed) ON client_reference = order_id
