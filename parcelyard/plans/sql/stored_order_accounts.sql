SELECT order_id, placed_at, stage, order_total, payment_method, transaction_id
FROM (
    SELECT
        order_id,
        CASE
            WHEN bool_or(is_dispatched) THEN 'dispatched'
            WHEN bool_or(is_sent) THEN 'sent'
            WHEN bool_or(is_exported) THEN 'exported'
            WHEN bool_or(is_approved) THEN 'approved'
            ELSE 'placed'
        END AS stage
    FROM mark_dispatched_orders
    GROUP BY order_id
)
JOIN order_times USING (order_id)
JOIN order_totals USING (order_id)
LEFT JOIN order_contacts USING (order_id)
