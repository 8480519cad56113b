WITH snapshots AS (
    SELECT
        received_at,
        row_number() OVER (ORDER BY received_at) AS place,
        lead(received_at) OVER (ORDER BY received_at) AS next_at
    FROM (SELECT DISTINCT received_at FROM stock_feed)
),
spells AS (
    SELECT
        sku, min(received_at) AS first_out_at, max(received_at) AS last_out_at,
        count(*) AS snapshot_count, min(stock_level) AS lowest_level
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY sku ORDER BY place) AS spell
        FROM stock_levels JOIN snapshots USING (received_at)
        WHERE stock_level <= 0
    )
    GROUP BY sku, spell
)
SELECT s.*, back.received_at AS restocked_at
FROM spells s
JOIN snapshots ON snapshots.received_at = s.last_out_at
LEFT JOIN stock_levels back
    ON back.sku = s.sku AND back.received_at = next_at AND back.stock_level > 0
