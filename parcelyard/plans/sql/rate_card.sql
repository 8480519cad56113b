SELECT
    r.rate_id, r.zone_code, r.tier, r.tier_key,
    max(o.max_weight) FILTER (o.max_weight < r.max_weight) AS above_weight,
    r.max_weight, r.price, r.delivery,
    CASE
        WHEN bool_or(o.max_weight = r.max_weight AND (o.price, o.rate_id) < (r.price, r.rate_id))
            THEN 'shadowed'
        WHEN bool_or(o.max_weight > r.max_weight AND o.price < r.price) THEN 'undercut'
        ELSE 'ok'
    END AS status
FROM complete_rates r
JOIN complete_rates o USING (zone_code, tier_key)
GROUP BY ALL
