-- When each order was placed and first dispatched.
SELECT order_id, placed_at, dispatched_at
FROM (SELECT order_id, min(date_added) AS placed_at FROM order_lines GROUP BY order_id)
LEFT JOIN (
    SELECT client_reference AS order_id, min(dispatched_at) AS dispatched_at
    FROM read_tracking_feed
    GROUP BY client_reference
) USING (order_id)
