SELECT order_id, max(date_added) AS order_date
FROM open_lines
WHERE is_approved AND NOT is_exported AND NOT is_sent AND NOT is_dispatched
GROUP BY order_id
