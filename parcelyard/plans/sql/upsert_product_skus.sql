SELECT * FROM entry_fields WHERE field_id <> 1849
UNION ALL
SELECT target_id, 1849, sku, handle FROM update_skus WHERE target = 'product'
