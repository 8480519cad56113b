SELECT
    line_id, order_id, g.sku, received_at AS snapshot_at, stock_level,
    coalesce(quantity > 0 AND quantity > stock_level, false) AS oversold
FROM goods g
JOIN stock_levels s ON s.sku = g.sku AND received_at <= date_added AND stock_level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1
