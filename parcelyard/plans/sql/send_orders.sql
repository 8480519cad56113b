SELECT
    order_id,
    coalesce(email, '') AS email_address,
    coalesce(delivery_country_name, '') AS delivery_country_name,
    total_text AS grand_total_inc,
    goods_lines AS product_count,
    (SELECT count(*) FROM order_lines l WHERE l.order_id = r.order_id) AS lines_flagged
FROM ready_orders r
JOIN order_totals USING (order_id)
LEFT JOIN order_headers USING (order_id)
