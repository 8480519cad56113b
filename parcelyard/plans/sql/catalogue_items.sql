SELECT
    product_id,
    row_id AS variant_row_id,
    CASE WHEN attribute1 NOT IN ('', '0') THEN option_id END AS option_id,
    concat(
        product_name,
        CASE WHEN attribute1 NOT IN ('', '0') THEN ' - ' || attribute1 END,
        CASE WHEN attribute2 NOT IN ('', '0') THEN ' - ' || attribute2 END
    ) AS description,
    CASE WHEN attribute1 NOT IN ('', '0') THEN variant_sku ELSE sku END AS product_code,
    CASE WHEN isbn NOT IN ('', '0') THEN isbn ELSE product_code END AS ean,
    CASE WHEN attribute1 NOT IN ('', '0') THEN variant_stock ELSE stock_level END AS stock
FROM items
