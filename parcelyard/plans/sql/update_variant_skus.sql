SELECT v.* REPLACE (u.sku AS sku)
FROM product_variants v
JOIN update_skus u ON u.target = 'variant' AND u.target_id = v.row_id::VARCHAR
