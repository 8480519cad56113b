SELECT
    line_id, order_id, sku, quantity, units_ahead,
    least(greatest(supply - units_ahead, 0), quantity) AS allocated,
    quantity - allocated AS backordered
FROM (
    SELECT
        *,
        (sum(quantity) OVER (PARTITION BY sku ORDER BY placed_at, order_id, line_id) - quantity)
            ::BIGINT AS units_ahead
    FROM stock_claims
    WHERE order_id IN (SELECT order_id FROM pending_goods)
)
