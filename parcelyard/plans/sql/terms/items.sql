-- Each variant row of a catalogue product, and each such product without one.
SELECT
    e.*,
    v.row_id, v.option_id, v.attribute1, v.attribute2, v.sku AS variant_sku, v.variant_stock,
    CASE WHEN v.sku NOT IN ('', '0') THEN v.sku ELSE e.sku END AS stock_sku,
    coalesce(v.variant_stock, e.stock_level) AS shop_stock
FROM entries e
LEFT JOIN (
    SELECT
        *,
        CASE WHEN regexp_full_match(bare, '-?[0-9]{1,9}(\.[0-9]{1,3})?')
            THEN try_cast(split_part(bare, '.', 1) AS BIGINT) END AS variant_stock
    FROM (
        SELECT *, trim(stock_level, (SELECT characters FROM padding)) AS bare FROM product_variants
    )
) v USING (product_id)
WHERE e.in_catalogue
