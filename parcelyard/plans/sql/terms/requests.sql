-- Each shipment once, with its zone.
SELECT s.*, c.zone_code
FROM (
    SELECT DISTINCT
        shipment_id, requested_at, to_address.country AS country, parcel.weight AS weight,
        ship_options.invoice_number AS order_id, coalesce(free_shipping, false) AS free_shipping,
        lower(chosen_tier) AS chosen_key
    FROM shipments
) s
LEFT JOIN countries c ON c.country_code = s.country
