WITH recovered AS (
    SELECT order_id FROM batch_orders WHERE folder = 'outbox' AND order_id <> ''
), chosen AS (
    SELECT order_id FROM ready_orders WHERE order_id NOT IN (SELECT order_id FROM recovered)
), tracked AS (
    SELECT client_reference FROM read_tracking_feed WHERE client_reference IS NOT NULL
), held AS (
    SELECT DISTINCT
        order_id, file_name,
        folder = 'outbox'
            OR file_name IN (SELECT file_name FROM order_batches WHERE folder = 'remote') AS arrived
    FROM batch_orders
    WHERE order_id <> '' AND (folder = 'outbox' OR file_name NOT IN (
        SELECT file_name FROM batch_files WHERE folder = 'outbox' AND is_readable
    ))
    UNION ALL
    SELECT order_id, NULL, true FROM chosen
), staged AS (
    SELECT
        order_id,
        CASE
            WHEN bool_or(is_dispatched) THEN 'dispatched'
            WHEN bool_or(is_sent) THEN 'sent'
            WHEN bool_or(is_exported) THEN 'exported'
            WHEN bool_or(is_approved) THEN 'approved'
            ELSE 'placed'
        END AS stage_before,
        order_id IN (SELECT client_reference FROM tracked) AS is_tracked
    FROM order_lines
    GROUP BY order_id
)
SELECT
    order_id, stage_before,
    CASE
        WHEN is_tracked OR stage_before = 'dispatched' THEN 'dispatched'
        WHEN order_id IN (SELECT * FROM recovered UNION SELECT * FROM chosen) THEN 'sent'
        ELSE stage_before
    END AS stage,
    NOT is_tracked AND order_id IN (SELECT order_id FROM pending_goods) AS is_pending,
    (SELECT count(*) FROM held WHERE held.order_id = s.order_id) AS batch_count,
    (SELECT count(*) FROM held WHERE held.order_id = s.order_id AND arrived) AS delivered_batches
FROM staged s
