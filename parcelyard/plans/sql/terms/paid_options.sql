-- Per shipment and tier the tightest band that fits, ranked by price.
SELECT
    *, row_number() OVER (PARTITION BY shipment_id ORDER BY price, tier_key)::INTEGER AS price_rank
FROM (
    SELECT s.shipment_id, r.*
    FROM requests s
    JOIN complete_rates r ON r.zone_code = s.zone_code AND s.weight <= r.max_weight
    QUALIFY row_number() OVER (
        PARTITION BY s.shipment_id, r.tier_key ORDER BY r.max_weight, r.price, r.rate_id
    ) = 1
)
