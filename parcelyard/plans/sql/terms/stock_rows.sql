-- The records of the stock files that name a SKU.
SELECT
    file_name, line_no, received_at, sku,
    CASE WHEN regexp_full_match(available, '-?[0-9]{1,9}(\.[0-9]{1,3})?')
        THEN try_cast(split_part(available, '.', 1) AS BIGINT) END AS stock_level,
    CASE WHEN regexp_full_match(physical, '-?[0-9]{1,9}(\.[0-9]{1,3})?')
        THEN try_cast(split_part(physical, '.', 1) AS BIGINT) END AS physical_stock
FROM (
    SELECT
        *,
        cells[list_position(headings, 'Product Code')] AS sku,
        trim(cells[list_position(headings, 'Available Stock')], (SELECT characters FROM padding))
            AS available,
        trim(cells[list_position(headings, 'Physical Stock')], (SELECT characters FROM padding))
            AS physical
    FROM feed_lines
    WHERE feed = 'stock_feed' AND is_record AND cells[-1] NOT IN ('', '0')
)
WHERE sku NOT IN ('', '0')
