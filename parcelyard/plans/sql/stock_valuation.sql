SELECT
    CASE grouping(category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END
        AS grain,
    category, brand,
    count(*) AS sku_count,
    coalesce(sum(warehouse_stock), 0)::BIGINT AS units,
    coalesce(sum(warehouse_stock * cost_price::DECIMAL(19, 2)), 0) AS cost_value,
    coalesce(sum(warehouse_stock * price::DECIMAL(19, 2)), 0) AS retail_value,
    coalesce(sum(warehouse_stock) FILTER (cost_price IS NULL), 0)::BIGINT AS uncosted_units
FROM read_stock_snapshot s
LEFT JOIN (
    SELECT * FROM items
    QUALIFY row_number() OVER (PARTITION BY stock_sku ORDER BY product_id DESC) = 1
) ON stock_sku = s.sku
WHERE warehouse_stock > 0
GROUP BY ROLLUP (category, brand)
