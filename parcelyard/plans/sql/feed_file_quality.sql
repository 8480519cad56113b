SELECT
    feed, file_name,
    (len(required) - coalesce(len(list_intersect(required, headings)), 0))::INTEGER
        AS missing_headings,
    count(line_no) AS data_lines,
    count(*) FILTER (NOT is_record) AS malformed_lines,
    count(*) FILTER (is_record AND is_filler) AS skipped_lines,
    count(*) FILTER (is_record AND NOT is_filler) AS kept_lines,
    kept_lines - count(DISTINCT line_text) FILTER (is_record AND NOT is_filler) AS repeated_lines
FROM (
    SELECT
        feed, file_name,
        any_value(cells) FILTER (line_no = 1) AS headings,
        CASE feed
            WHEN 'tracking_feed' THEN ['Client Reference']
            WHEN 'stock_feed' THEN ['Product Code', 'Available Stock']
            ELSE ['product_id', 'product_attribute_id', 'sku']
        END AS required
    FROM feed_cells
    GROUP BY feed, file_name
)
LEFT JOIN (
    SELECT * EXCLUDE (headings), feed <> 'sku_changes' AND cells[-1] IN ('', '0') AS is_filler
    FROM feed_lines
) USING (feed, file_name)
GROUP BY feed, file_name, required, headings
