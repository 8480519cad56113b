SELECT
    shipment_id, zone_code,
    count(tier_key)::INTEGER AS option_count,
    arg_min(tier_key, price_rank) AS lowest_tier_key,
    arg_min(price, price_rank) AS lowest_price,
    arg_min(delivery, price_rank) AS lowest_delivery,
    max(tier_key) FILTER (tier_key = chosen_key) AS chosen_tier_key,
    max(price) FILTER (tier_key = chosen_key) AS chosen_price,
    max(delivery) FILTER (tier_key = chosen_key) AS chosen_delivery,
    CASE WHEN count(tier_key) = 0 THEN 'No rates found for the supplied shipment' END
        AS error_message
FROM requests
LEFT JOIN shipment_rate_options USING (shipment_id)
GROUP BY shipment_id, zone_code
