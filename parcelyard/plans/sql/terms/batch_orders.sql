-- One row per order in a readable batch.
SELECT
    folder, file_name, written_at, order_position,
    max(content) FILTER (element = 'order_id') AS order_id,
    max(content) FILTER (element = 'order_date') AS date_text,
    trim(
        replace(max(content) FILTER (element = 'grand_total_inc'), ',', ''),
        (SELECT characters FROM padding)
    ) AS total_text
FROM batch_values
WHERE part_no = 0
GROUP BY folder, file_name, written_at, order_position
