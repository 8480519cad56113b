SELECT order_id, order_date, goods_lines, order_total
FROM ready_orders
JOIN order_totals USING (order_id)
