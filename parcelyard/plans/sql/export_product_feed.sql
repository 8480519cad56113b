SELECT
    row_number() OVER (ORDER BY product_name NULLS FIRST, product_id, variant_row_id NULLS FIRST)
        AS counter,
    product_id, option_id, product_code, description, stock_control_group,
    20 AS vat_code,
    coalesce(CASE WHEN is_vat_free = 'no' THEN round(price * 0.8, 2) ELSE price END, 0)
        ::DECIMAL(18, 2) AS price_ex_vat,
    coalesce(price, 0) AS price_inc_vat,
    brand_code AS supplier_code, brand_name AS supplier_name,
    coalesce(cost_price, 0) AS cost_price,
    'GBP' AS supplier_currency, '' AS supplier_product_code, ean, 0 AS carton_quantity,
    coalesce(weight * 1000, 0)::BIGINT AS weight_grams,
    height, width, depth, classification_code, classification_name, brand_code, brand_name,
    brand_code AS manufacturer_code, brand_name AS manufacturer_name
FROM catalogue_items
JOIN coded_products USING (product_id)
WHERE available_from < TIMESTAMP '2018-01-01 00:00:00' AND stock <> 0
