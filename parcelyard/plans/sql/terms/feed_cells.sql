-- The lines of all feeds with their cells, last cell first; null where the quoting is broken.
SELECT
    *,
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
        THEN list_reverse(list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        )) END AS cells
FROM (
    SELECT 'tracking_feed' AS feed, * FROM tracking_feed
    UNION ALL SELECT 'stock_feed', * FROM stock_feed
    UNION ALL SELECT 'sku_changes', * FROM sku_changes
)
