SELECT p.*, r.tier_key, r.price
FROM (
    SELECT w.*, zone_code
    FROM (
        SELECT
            order_id,
            coalesce(sum(quantity * (weight * 1000)::BIGINT) FILTER (is_packed AND weight > 0), 0)
                ::BIGINT AS weight_grams,
            count(*) FILTER (is_packed AND coalesce(weight, 0) <= 0) AS unweighed_lines
        FROM (
            SELECT *, quantity > 0 AND NOT is_pseudo AND is_digital = 'no' AS is_packed
            FROM ready_goods
        )
        GROUP BY order_id
    ) w
    LEFT JOIN order_contacts USING (order_id)
    LEFT JOIN countries ON country_code = delivery_country
) p
LEFT JOIN rate_card r
    ON r.zone_code = p.zone_code AND r.status <> 'shadowed' AND weight_grams <= r.max_weight
    AND (r.above_weight IS NULL OR weight_grams > r.above_weight)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY r.price, r.tier_key) = 1
