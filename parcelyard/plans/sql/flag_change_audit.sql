SELECT
    f.flag,
    count(DISTINCT o.order_id) AS listed_orders,
    count(DISTINCT o.order_id) - count(DISTINCT l.order_id) AS unknown_orders,
    count(l.line_id) AS matched_lines,
    count(l.line_id) FILTER (l.flags[f.place] IS NOT TRUE) AS changed_lines,
    count(DISTINCT l.order_id) FILTER (l.flags[f.place] IS NOT TRUE) AS changed_orders
FROM (VALUES ('exported', 1), ('sent', 2), ('dispatched', 3)) f(flag, place)
LEFT JOIN (
    SELECT 'exported' AS flag, order_id FROM ready_orders
    UNION SELECT 'sent', order_id FROM batch_orders WHERE folder = 'outbox'
    UNION SELECT 'dispatched', client_reference FROM read_tracking_feed
) o ON o.flag = f.flag AND o.order_id <> ''
LEFT JOIN (SELECT *, [is_exported, is_sent, is_dispatched] AS flags FROM order_lines) l
    ON l.order_id = o.order_id
GROUP BY f.flag
