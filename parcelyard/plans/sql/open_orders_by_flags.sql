SELECT
    approved, exported, sent, dispatched,
    count(l.line_id) AS line_count, count(DISTINCT l.order_id) AS order_count
FROM (
    SELECT *
    FROM unnest(['true', 'false', 'any']) a(approved),
        unnest(['true', 'false', 'any']) e(exported),
        unnest(['true', 'false', 'any']) s(sent),
        unnest(['true', 'false', 'any']) d(dispatched)
)
LEFT JOIN open_lines l
    ON approved IN ('any', is_approved::VARCHAR) AND exported IN ('any', is_exported::VARCHAR)
    AND sent IN ('any', is_sent::VARCHAR) AND dispatched IN ('any', is_dispatched::VARCHAR)
GROUP BY ALL
