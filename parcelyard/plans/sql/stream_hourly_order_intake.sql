SELECT
    date_trunc('hour', date_added) AS hour_start,
    count(DISTINCT order_id) AS order_count,
    count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(line_amount), 0) AS amount
FROM goods
WHERE date_added IS NOT NULL
GROUP BY ALL
