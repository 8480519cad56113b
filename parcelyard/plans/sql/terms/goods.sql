-- The goods lines, with their product's fields and their option's.
SELECT
    l.*,
    coalesce(l.product_id IN ('six-month', 'the-forecast', 'gift', 'none'), false) AS is_pseudo,
    CASE WHEN l.option_id NOT IN ('', '0') THEN o.sku ELSE e.sku END AS sku,
    e.product_name, e.isbn, e.is_digital, e.is_pre_order, e.is_vat_free, e.weight,
    o.attribute1, o.attribute2, o.ean, o.product_id AS option_product_id
FROM order_lines l
LEFT JOIN entries e ON e.product_id = l.product_id
LEFT JOIN (
    SELECT * FROM product_variants
    WHERE option_id NOT IN ('', '0')
    QUALIFY row_number() OVER (PARTITION BY option_id ORDER BY row_id DESC) = 1
) o ON o.option_id = l.option_id
WHERE l.product_id IS NULL OR l.product_id NOT IN ('shipping', 'discount')
