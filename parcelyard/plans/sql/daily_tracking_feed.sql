SELECT
    *,
    (SELECT count(*) FROM order_lines WHERE order_id = client_reference) AS line_count,
    (
        SELECT count(*) FROM order_lines
        WHERE order_id = client_reference AND is_dispatched IS NOT TRUE
    ) AS lines_to_flag
FROM (
    SELECT client_reference, feed_day, count(*) AS tracking_rows
    FROM (
        SELECT *, (SELECT max(received_at)::DATE FROM tracking_feed) AS feed_day
        FROM read_tracking_feed
    )
    WHERE client_reference <> '' AND contains(file_name, strftime(feed_day, '%Y%m%d'))
    GROUP BY ALL
)
