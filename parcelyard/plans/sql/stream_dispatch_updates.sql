SELECT
    order_id, line_count, dispatched_lines, coalesce(mentions, 0) AS tracking_rows,
    first_received_at
FROM (
    SELECT order_id, count(*) AS line_count, count(*) FILTER (is_dispatched) AS dispatched_lines
    FROM mark_dispatched_orders
    GROUP BY order_id
)
LEFT JOIN (
    SELECT client_reference AS order_id, count(*) AS mentions, min(received_at) AS first_received_at
    FROM read_tracking_feed
    JOIN tracking_feed USING (file_name, line_no)
    GROUP BY client_reference
) USING (order_id)
