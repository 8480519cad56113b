SELECT
    CASE grouping(order_month, country) WHEN 0 THEN 'country' WHEN 1 THEN 'month' ELSE 'total' END
        AS grain,
    order_month, country,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(line_amount), 0) AS gross,
    coalesce(sum(line_net), 0) AS net,
    gross - net AS vat
FROM (
    SELECT
        order_id, quantity, line_amount,
        date_trunc('month', g.date_added)::DATE AS order_month,
        upper(trim(delivery_country, (SELECT characters FROM padding))) AS country,
        CASE WHEN is_vat_free = 'no' THEN round(line_amount * 0.8, 2) ELSE line_amount END
            AS line_net
    FROM goods g
    LEFT JOIN order_contacts USING (order_id)
    WHERE is_approved
)
GROUP BY ROLLUP (order_month, country)
