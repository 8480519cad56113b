SELECT
    file_name, line_no,
    cells[list_position(headings, 'Client Reference')] AS client_reference,
    CASE WHEN strftime(try_cast(date_text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date_text
            AND regexp_matches(date_text, '^[0-9]{4}-') AND date_text NOT LIKE '0000%'
        THEN try_cast(date_text AS TIMESTAMP) END AS dispatched_at,
    cells[list_position(headings, 'Courier')] AS courier,
    cells[list_position(headings, 'Tracking Number')] AS tracking_number,
    cells[list_position(headings, 'Notes')] AS notes
FROM (SELECT *, cells[list_position(headings, 'Dispatch Date')] AS date_text FROM feed_lines)
WHERE feed = 'tracking_feed' AND file_name LIKE '%csv' AND is_record AND cells[-1] NOT IN ('', '0')
