SELECT
    order_id,
    row_number() OVER (ORDER BY order_date DESC, order_id)::INTEGER AS queue_position,
    order_date, cart_total, shipping, discount, order_total
FROM ready_orders
JOIN order_totals USING (order_id)
QUALIFY queue_position <= 10
