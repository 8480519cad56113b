-- The records of the SKU change files, routed, and whether each is the last for its target.
SELECT
    *,
    row_number() OVER (
        PARTITION BY target, target_id ORDER BY received_at DESC, file_name DESC, line_no DESC
    ) = 1 AS wins
FROM (
    SELECT
        file_name, line_no, received_at,
        CASE WHEN option_cell <> '' THEN 'variant' ELSE 'product' END AS target,
        trim(
            CASE WHEN option_cell <> '' THEN option_cell ELSE coalesce(product_cell, '') END,
            (SELECT characters FROM padding)
        ) AS target_id,
        trim(coalesce(sku_cell, ''), (SELECT characters FROM padding)) AS new_sku
    FROM (
        SELECT
            *,
            cells[list_position(headings, 'product_id')] AS product_cell,
            cells[list_position(headings, 'product_attribute_id')] AS option_cell,
            cells[list_position(headings, 'sku')] AS sku_cell
        FROM feed_lines
        WHERE feed = 'sku_changes' AND is_record
    )
)
