-- The goods lines of ready orders, numbered, with the texts that their documents can carry.
SELECT
    order_id,
    row_number() OVER (PARTITION BY order_id ORDER BY line_id)::INTEGER AS product_position,
    attribute1 NOT IN ('', '0') AS has_attribute,
    format('{:,.2f}', coalesce(line_total, 0)::DOUBLE) AS total_text,
    format('{:,.2f}', coalesce(unit_price, 0)::DOUBLE) AS unit_text,
    regexp_replace(
        coalesce(COLUMNS('^(product_id|sku|barcode|title|attribute1|attribute2)$'), ''),
        '[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]', '', 'g'
    ) AS "\1"
FROM enriched_order_lines
WHERE order_id IN (SELECT order_id FROM ready_orders)
