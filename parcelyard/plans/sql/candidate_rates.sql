SELECT shipment_id, zone_code, weight, rate_id
FROM requests
JOIN complete_rates USING (zone_code)
WHERE weight <= max_weight
