SELECT
    target, row_id::VARCHAR AS target_id, new_sku AS sku, NULL::VARCHAR AS handle,
    file_name, line_no
FROM change_records c
JOIN product_variants ON option_id = c.target_id
WHERE wins AND target = 'variant'
UNION ALL
SELECT target, target_id, new_sku, lower(new_sku), file_name, line_no
FROM change_records
WHERE wins AND target = 'product'
