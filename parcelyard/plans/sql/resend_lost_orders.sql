WITH awaited AS (
    SELECT order_id FROM open_lines WHERE is_approved AND is_exported
    EXCEPT SELECT order_id FROM order_lines WHERE is_dispatched
    EXCEPT SELECT client_reference FROM read_tracking_feed
), held AS (
    SELECT
        order_id,
        bool_or(folder = 'outbox' OR file_name IN (
            SELECT file_name FROM order_batches WHERE folder = 'remote'
        )) AS is_on_its_way
    FROM batch_orders
    WHERE order_id <> ''
    GROUP BY order_id
)
SELECT
    order_id,
    CASE WHEN is_on_its_way IS NULL THEN 'no_batch' ELSE 'never_listed' END AS reason,
    total_text AS grand_total_inc,
    goods_lines AS product_count,
    (SELECT count(*) FROM order_lines l WHERE l.order_id = a.order_id) AS lines_flagged
FROM awaited a
JOIN order_times USING (order_id)
JOIN order_totals USING (order_id)
LEFT JOIN held USING (order_id)
WHERE coalesce(NOT is_on_its_way, placed_at >= (SELECT min(written_at) FROM order_batches))
