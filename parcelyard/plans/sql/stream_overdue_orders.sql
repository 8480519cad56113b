SELECT
    order_id,
    placed_at + INTERVAL 72 HOUR AS due_at,
    dispatched_at,
    CASE WHEN dispatched_at IS NULL THEN 'not_dispatched' ELSE 'dispatched_late' END AS status
FROM order_times
WHERE order_id IN (SELECT order_id FROM order_lines WHERE is_sent)
    AND due_at < (SELECT max(received_at) FROM tracking_feed)
    AND (dispatched_at IS NULL OR dispatched_at > due_at)
