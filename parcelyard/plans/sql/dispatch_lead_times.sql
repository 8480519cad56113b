SELECT
    order_month, zone_code, order_count,
    min(seconds) FILTER (not_slower * 100 >= order_count * 50) AS median_seconds,
    min(seconds) FILTER (not_slower * 100 >= order_count * 90) AS p90_seconds,
    max(seconds) AS max_seconds,
    avg(seconds) AS mean_seconds
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY order_month, zone_code) AS order_count,
        count(*) OVER (PARTITION BY order_month, zone_code ORDER BY seconds) AS not_slower
    FROM (
        SELECT
            date_trunc('month', placed_at)::DATE AS order_month, zone_code,
            date_sub('second', placed_at, dispatched_at) AS seconds
        FROM order_times
        LEFT JOIN order_contacts USING (order_id)
        LEFT JOIN countries ON country_code = delivery_country
        WHERE dispatched_at >= placed_at
    )
)
GROUP BY order_month, zone_code, order_count
