SELECT *, format('{:,.2f}', order_total::DOUBLE) AS total_text
FROM (
    SELECT *, (cart_total + shipping + discount)::DECIMAL(38, 2) AS order_total
    FROM (
        SELECT
            order_id,
            count(*) FILTER (is_goods) AS goods_lines,
            coalesce(sum(line_amount) FILTER (is_goods), 0) AS cart_total,
            coalesce(first(line_amount ORDER BY line_id) FILTER (product_id = 'shipping'), 0)
                AS shipping,
            -coalesce(first(line_amount ORDER BY line_id) FILTER (product_id = 'discount'), 0)
                AS discount
        FROM (
            SELECT *, coalesce(product_id NOT IN ('shipping', 'discount'), true) AS is_goods
            FROM order_lines
        )
        GROUP BY order_id
    )
)
