SELECT
    r.rate_id, r.zone_code, r.tier_key, r.max_weight,
    (SELECT count(*) FROM requests f WHERE f.zone_code = r.zone_code AND f.weight <= r.max_weight)
        AS fitting,
    count(o.rate_id) AS offered,
    count(*) FILTER (o.price_rank = 1) AS cheapest,
    count(*) FILTER (o.tier_key = s.chosen_key) AS chosen
FROM complete_rates r
LEFT JOIN shipment_rate_options o ON o.rate_id = r.rate_id
LEFT JOIN requests s ON s.shipment_id = o.shipment_id
GROUP BY r.rate_id, r.zone_code, r.tier_key, r.max_weight
