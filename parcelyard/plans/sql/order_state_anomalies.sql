SELECT order_id, anomaly, count(*) AS line_count
FROM (
    SELECT order_id, unnest([
        CASE WHEN is_exported AND is_approved IS NOT TRUE THEN 'exported_unapproved' END,
        CASE WHEN is_sent AND is_exported IS NOT TRUE THEN 'sent_unexported' END,
        CASE WHEN is_dispatched AND is_sent IS NOT TRUE THEN 'dispatched_unsent' END,
        CASE WHEN is_behind THEN 'left_behind' END,
        CASE WHEN is_approved IS NULL OR is_exported IS NULL OR is_sent IS NULL
            OR is_dispatched IS NULL THEN 'null_flag' END
    ]) AS anomaly
    FROM (
        SELECT
            *,
            (is_approved IS NOT TRUE AND bool_or(is_approved) OVER whole)
            OR (is_exported IS NOT TRUE AND bool_or(is_exported) OVER whole)
            OR (is_sent IS NOT TRUE AND bool_or(is_sent) OVER whole)
            OR (is_dispatched IS NOT TRUE AND bool_or(is_dispatched) OVER whole) AS is_behind
        FROM order_lines
        WINDOW whole AS (PARTITION BY order_id)
    )
)
WHERE anomaly IS NOT NULL
GROUP BY ALL
