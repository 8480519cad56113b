SELECT
    r.*,
    coalesce(sum(quantity), 0)::BIGINT AS dispatched_units,
    level_change + dispatched_units AS unexplained
FROM (
    SELECT
        sku, received_at AS snapshot_at, lag(received_at) OVER in_turn AS previous_at,
        stock_level, stock_level - lag(stock_level) OVER in_turn AS level_change
    FROM stock_levels
    WHERE stock_level IS NOT NULL
    WINDOW in_turn AS (PARTITION BY sku ORDER BY received_at)
) r
LEFT JOIN (SELECT sku, quantity, dispatched_at FROM goods JOIN order_times USING (order_id)) d
    ON d.sku = r.sku AND dispatched_at > previous_at AND dispatched_at <= snapshot_at
WHERE previous_at IS NOT NULL
GROUP BY r.sku, snapshot_at, previous_at, stock_level, level_change
