SELECT
    kind, full_name, short_code,
    count(*) AS product_count,
    count(*) OVER (PARTITION BY kind, short_code) AS names_sharing_code
FROM (
    SELECT 'brand' AS kind, brand_name AS full_name, brand_code AS short_code FROM coded_products
    UNION ALL
    SELECT 'category', classification_name, classification_code FROM coded_products
)
GROUP BY kind, full_name, short_code
