SELECT
    sku_key,
    count(*) AS item_count,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT stock_sku) AS spelling_count,
    min(product_id) AS first_product_id,
    coalesce(sum(shop_stock), 0)::BIGINT AS total_shop_stock
FROM (
    SELECT
        *, upper(replace(trim(stock_sku, (SELECT characters FROM padding)), 'ß', 'SS')) AS sku_key
    FROM items
    WHERE stock_sku NOT IN ('', '0')
)
GROUP BY sku_key
HAVING count(*) > 1
