SELECT
    folder, file_name, order_position, order_id,
    CASE WHEN strftime(try_cast(date_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date_text
        THEN try_cast(date_text AS TIMESTAMP) END AS order_date,
    CASE WHEN regexp_full_match(total_text, '-?[0-9]{1,9}(\.[0-9]{1,3})?')
        THEN round(try_cast(total_text AS DECIMAL(12, 3)), 2)::DECIMAL(18, 2) END AS grand_total,
    count(quantity) AS product_count,
    coalesce(sum(quantity), 0)::BIGINT AS units
FROM batch_orders
LEFT JOIN batch_products USING (folder, file_name, order_position)
GROUP BY ALL
