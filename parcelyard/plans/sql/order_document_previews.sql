SELECT
    order_id, product_position, '' AS line_text, sku, barcode, title, unit_text AS price_inc,
    attribute1 || ' ' || attribute2 AS attribute_summary
FROM ready_products
