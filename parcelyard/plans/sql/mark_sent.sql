SELECT * REPLACE (
    CASE WHEN order_id <> '' AND order_id IN (
        SELECT order_id FROM batch_orders WHERE folder = 'outbox'
    ) THEN true ELSE is_sent END AS is_sent
)
FROM order_lines
