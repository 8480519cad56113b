SELECT
    date_trunc('month', requested_at)::DATE AS quote_month, zone_code, free_shipping,
    count(*) AS order_count,
    sum(shipping) AS charged,
    sum(cost) AS rate_cost,
    sum(shipping) - sum(cost) AS margin,
    count(*) FILTER (shipping < cost) AS undercharged_orders
FROM (
    SELECT
        s.order_id, s.requested_at, s.zone_code, s.free_shipping,
        coalesce(min(price) FILTER (tier_key = chosen_key), min(price)) AS cost
    FROM (
        SELECT * FROM requests
        QUALIFY row_number() OVER (
            PARTITION BY order_id ORDER BY requested_at DESC, shipment_id DESC
        ) = 1
    ) s
    JOIN paid_options USING (shipment_id)
    GROUP BY ALL
)
JOIN order_totals USING (order_id)
GROUP BY ALL
