SELECT
    *,
    CASE
        WHEN NOT regexp_full_match(barcode, '[0-9]{13}') THEN 'bad_format'
        WHEN list_sum(list_transform(
            range(1, 14), lambda i: try_cast(barcode[i] AS INTEGER) * (3 - 2 * (i % 2))
        )) % 10 = 0 THEN 'valid'
        ELSE 'bad_check_digit'
    END AS status,
    count(*) OVER (PARTITION BY barcode) AS shared_by
FROM (
    SELECT origin, owner_id, replace(replace(stored, ' ', ''), '-', '') AS barcode
    FROM (
        SELECT 'product' AS origin, entry_id AS owner_id, field_value AS stored
        FROM entry_fields
        WHERE field_id = 1693
        UNION ALL
        SELECT 'variant', row_id::VARCHAR, ean FROM product_variants
    )
    WHERE stored NOT IN ('', '0')
)
