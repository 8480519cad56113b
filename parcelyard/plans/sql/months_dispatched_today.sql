SELECT *
FROM load_order_history
WHERE EXISTS (
    SELECT *
    FROM order_lines
    JOIN read_tracking_feed ON client_reference = order_id
    WHERE is_dispatched IS NOT TRUE
        AND contains(file_name, (SELECT strftime(max(received_at), '%Y%m%d') FROM tracking_feed))
        AND date_trunc('month', date_added)::DATE IS NOT DISTINCT FROM order_month
)
