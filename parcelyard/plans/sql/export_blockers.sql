SELECT order_id, problem, count(*) AS occurrences
FROM (
    SELECT order_id, unnest([
        CASE WHEN NOT is_pseudo AND coalesce(sku, '') IN ('', '0') THEN 'no_sku' END,
        CASE WHEN option_id NOT IN ('', '0') AND (option_product_id = product_id) IS NOT TRUE
            THEN 'wrong_option' END,
        CASE WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' END,
        CASE WHEN line_amount IS NULL THEN 'no_amount' END,
        CASE WHEN is_pre_order = 'yes' THEN 'pre_order' END
    ]) AS problem
    FROM ready_goods
    UNION ALL
    SELECT r.order_id, unnest(CASE WHEN h.order_id IS NULL THEN ['no_header'] ELSE [
        CASE WHEN trim(coalesce(delivery_address_1, ''), (SELECT characters FROM padding)) = ''
            OR trim(coalesce(delivery_postcode, ''), (SELECT characters FROM padding)) = ''
            THEN 'no_address' END,
        CASE WHEN zone_code IS NULL THEN 'no_zone' END
    ] END)
    FROM ready_orders r
    LEFT JOIN order_contacts h ON h.order_id = r.order_id
    LEFT JOIN countries ON country_code = delivery_country
)
WHERE problem IS NOT NULL
GROUP BY ALL
