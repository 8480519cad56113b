SELECT
    * EXCLUDE (is_new),
    CASE WHEN is_new THEN 'inserted' WHEN sku IS DISTINCT FROM old_sku THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM (
    SELECT
        'variant' AS target, row_id::VARCHAR AS target_id, v.sku AS old_sku,
        coalesce(new_sku, v.sku) AS sku, NULL::VARCHAR AS handle, false AS is_new
    FROM product_variants v
    LEFT JOIN change_records c ON c.wins AND c.target = 'variant' AND c.target_id = v.option_id
    UNION ALL
    SELECT
        'product', coalesce(entry_id, target_id), field_value, coalesce(new_sku, field_value),
        coalesce(lower(new_sku), handle), entry_id IS NULL
    FROM (SELECT * FROM entry_fields WHERE field_id = 1849)
    FULL JOIN (SELECT * FROM change_records WHERE wins AND target = 'product')
        ON target_id = entry_id
)
