SELECT
    shipment_id, requested_at, q.zone_code, option_count > 0 AS is_rated,
    lowest_tier_key, lowest_price
FROM quote_shipments q
JOIN requests USING (shipment_id)
