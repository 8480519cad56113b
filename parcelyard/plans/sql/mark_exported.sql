SELECT * REPLACE (
    CASE WHEN order_id IN (SELECT order_id FROM ready_orders) THEN true ELSE is_exported END
        AS is_exported
)
FROM order_lines
