SELECT
    client_reference, tracking_rows, first_file,
    count(order_id) AS candidate_orders,
    CASE WHEN count(order_id) = 1 THEN min(order_id) END AS suggested_order_id
FROM (
    SELECT
        client_reference, count(*) AS tracking_rows, min(file_name) AS first_file,
        ltrim(upper(trim(client_reference, (SELECT characters FROM padding))), '0') AS loose
    FROM read_tracking_feed
    WHERE client_reference <> '' AND client_reference NOT IN (SELECT order_id FROM order_lines)
    GROUP BY client_reference
)
LEFT JOIN (
    SELECT DISTINCT
        order_id,
        nullif(ltrim(upper(trim(order_id, (SELECT characters FROM padding))), '0'), '') AS loose
    FROM order_lines
) USING (loose)
GROUP BY client_reference, tracking_rows, first_file
