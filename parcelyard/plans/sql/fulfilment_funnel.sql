SELECT
    order_month, stage,
    count(*) AS order_count,
    sum(order_total) AS order_value,
    min(placed_at) AS oldest_placed_at,
    count(*) / sum(count(*)) OVER (PARTITION BY order_month) AS month_share
FROM (
    SELECT
        order_id,
        min(date_added) AS placed_at,
        date_trunc('month', min(date_added))::DATE AS order_month,
        CASE
            WHEN bool_or(is_dispatched) THEN 'dispatched'
            WHEN bool_or(is_sent) THEN 'sent'
            WHEN bool_or(is_exported) THEN 'exported'
            WHEN bool_or(is_approved) THEN 'approved'
            ELSE 'placed'
        END AS stage
    FROM order_lines
    GROUP BY order_id
)
JOIN order_totals USING (order_id)
GROUP BY order_month, stage
