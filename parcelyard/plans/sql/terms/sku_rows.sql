-- Every stored SKU, under the target that names it.
SELECT 'variant' AS target, option_id AS target_id, row_id, sku FROM product_variants
UNION ALL
SELECT 'product', entry_id, 0, field_value FROM entry_fields WHERE field_id = 1849
