SELECT
    shipment_id, country, weight, zone_code, heaviest_band,
    CASE
        WHEN zone_code IS NULL THEN 'no_zone'
        WHEN heaviest_band IS NULL THEN 'no_rates'
        WHEN weight IS NULL THEN 'no_weight'
        ELSE 'too_heavy'
    END AS reason,
    'No rates found for the supplied shipment' AS error_message
FROM requests
LEFT JOIN (SELECT zone_code, max(max_weight) AS heaviest_band FROM complete_rates GROUP BY ALL)
    USING (zone_code)
WHERE shipment_id NOT IN (SELECT shipment_id FROM shipment_rate_options)
