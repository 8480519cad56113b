SELECT
    first_order_id, order_count, weight_grams, separate_price,
    min(r.price) AS combined_price,
    separate_price - min(r.price) AS saving
FROM (
    SELECT
        zone_code, min(order_id) AS first_order_id, count(*) AS order_count,
        sum(weight_grams)::BIGINT AS weight_grams, sum(price) AS separate_price
    FROM quote_ready_orders
    JOIN (
        SELECT
            order_id, delivery_country,
            lower(trim(coalesce(delivery_postcode, ''), (SELECT characters FROM padding))) AS code,
            lower(trim(coalesce(delivery_address_1, ''), (SELECT characters FROM padding))) AS one,
            lower(trim(coalesce(delivery_address_2, ''), (SELECT characters FROM padding))) AS two
        FROM order_contacts
    ) USING (order_id)
    WHERE price IS NOT NULL AND code <> '' AND one <> ''
    GROUP BY zone_code, delivery_country, code, one, two
    HAVING count(*) > 1
) p
LEFT JOIN rate_card r
    ON r.zone_code = p.zone_code AND r.status <> 'shadowed' AND weight_grams <= r.max_weight
    AND (r.above_weight IS NULL OR weight_grams > r.above_weight)
GROUP BY first_order_id, order_count, weight_grams, separate_price
