SELECT
    sku, stock_level,
    min(received_at) OVER (PARTITION BY sku) AS first_seen_at,
    received_at AS last_seen_at,
    received_at = (SELECT max(received_at) FROM stock_feed) AS is_current
FROM stock_levels
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY received_at DESC) = 1
