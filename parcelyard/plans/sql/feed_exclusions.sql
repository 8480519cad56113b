SELECT
    product_id, variant_row_id, product_code,
    CASE
        WHEN available_from IS NULL THEN 'no_date'
        WHEN available_from >= TIMESTAMP '2018-01-01 00:00:00' THEN 'not_yet_available'
        WHEN stock IS NULL THEN 'no_stock_figure'
        WHEN stock = 0 THEN 'sold_out'
    END AS reason
FROM catalogue_items
JOIN entries USING (product_id)
WHERE reason IS NOT NULL
