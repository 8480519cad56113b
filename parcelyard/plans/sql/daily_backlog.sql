WITH stays AS (
    SELECT
        placed_at::DATE AS entered,
        CASE WHEN dispatched_at IS NOT NULL THEN greatest(placed_at, dispatched_at)::DATE END
            AS gone
    FROM order_times
    WHERE placed_at > TIMESTAMP '2017-03-26 00:00:00'
)
SELECT
    backlog_day,
    count(*) FILTER (entered = backlog_day) AS placed_orders,
    count(*) FILTER (gone = backlog_day) AS dispatched_orders,
    count(*) FILTER (gone IS NULL OR gone > backlog_day) AS backlog,
    min(entered) FILTER (gone IS NULL OR gone > backlog_day) AS oldest_waiting_day
FROM (
    SELECT
        unnest(generate_series(min(entered), max(coalesce(gone, entered)), INTERVAL 1 DAY))::DATE
            AS backlog_day
    FROM stays
)
JOIN stays ON entered <= backlog_day
GROUP BY backlog_day
