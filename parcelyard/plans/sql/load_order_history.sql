SELECT
    date_trunc('month', date_added)::DATE AS order_month,
    count(*) AS line_count,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(line_amount), 0) AS amount
FROM order_lines
GROUP BY ALL
