SELECT
    line_id, order_id, product_id, quantity, line_amount AS line_total,
    -- Divided in whole pence, because DuckDB divides decimals as doubles.
    (
        sign(line_amount) * sign(quantity)
        * ((abs(line_amount * 200)::HUGEINT + abs(quantity))
            // nullif(2 * abs(quantity::BIGINT), 0))
        * 0.01
    )::DECIMAL(18, 2) AS unit_price,
    product_name AS title, attribute1, attribute2, sku,
    CASE WHEN ean NOT IN ('', '0') THEN ean WHEN isbn NOT IN ('', '0') THEN isbn ELSE '' END
        AS barcode,
    is_digital IS DISTINCT FROM 'yes' AND is_pre_order IS DISTINCT FROM 'yes' AS is_shippable
FROM goods
