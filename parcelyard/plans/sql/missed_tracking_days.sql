WITH files AS (
    SELECT
        try_strptime(regexp_extract(file_name, '[0-9]{8}'), '%Y%m%d')::DATE AS feed_day,
        min(received_at)::DATE AS arrived_on,
        (SELECT count(*) FROM read_tracking_feed t WHERE t.file_name = f.file_name) AS row_count
    FROM tracking_feed f
    WHERE file_name LIKE '%csv'
    GROUP BY file_name
)
SELECT
    feed_day,
    count(arrived_on) AS file_count,
    count(*) FILTER (arrived_on > feed_day) AS late_files,
    coalesce(sum(row_count), 0)::BIGINT AS tracking_rows,
    coalesce(sum(row_count) FILTER (arrived_on > feed_day), 0)::BIGINT AS late_rows,
    CASE WHEN file_count = 0 THEN 'missing' WHEN late_files > 0 THEN 'late' ELSE 'on_time' END
        AS status
FROM (
    SELECT unnest(generate_series(min(feed_day), max(feed_day), INTERVAL 1 DAY))::DATE AS feed_day
    FROM files
)
LEFT JOIN files USING (feed_day)
GROUP BY feed_day
