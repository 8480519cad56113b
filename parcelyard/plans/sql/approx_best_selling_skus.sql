SELECT
    order_month, sku,
    (sum(count(*)) OVER (PARTITION BY order_month))::BIGINT AS month_lines,
    count(*) AS estimated_lines
FROM (SELECT date_trunc('month', date_added)::DATE AS order_month, sku FROM goods)
WHERE order_month IS NOT NULL AND sku NOT IN ('', '0')
GROUP BY order_month, sku
QUALIFY estimated_lines * 1000 >= month_lines
