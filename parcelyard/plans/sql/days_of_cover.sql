SELECT
    *,
    greatest(free_stock, 0) * 28 / nullif(units_sold, 0) AS cover_days,
    greatest(units_sold - free_stock, 0) AS reorder_units
FROM (
    SELECT
        sku,
        (coalesce(warehouse_stock, 0) - coalesce(pending, 0))::BIGINT AS free_stock,
        coalesce(sold, 0)::BIGINT AS units_sold
    FROM read_stock_snapshot
    LEFT JOIN (SELECT sku, sum(quantity) AS pending FROM pending_goods GROUP BY sku) USING (sku)
    LEFT JOIN (
        SELECT sku, sum(quantity) AS sold
        FROM goods
        WHERE quantity > 0
            AND date_added <= (SELECT max(received_at) FROM stock_feed)
            AND date_added > (SELECT max(received_at) FROM stock_feed) - INTERVAL 28 DAY
        GROUP BY sku
    ) USING (sku)
)
