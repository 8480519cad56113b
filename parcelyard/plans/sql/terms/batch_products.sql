-- One row per product in a readable batch.
SELECT
    folder, file_name, order_position, sku,
    CASE WHEN regexp_full_match(bare, '-?[0-9]{1,9}(\.[0-9]{1,3})?')
        THEN try_cast(split_part(bare, '.', 1) AS BIGINT) ELSE 0 END AS quantity
FROM (
    SELECT
        folder, file_name, order_position,
        max(content) FILTER (element = 'reference') AS sku,
        trim(max(content) FILTER (element = 'quantity'), (SELECT characters FROM padding)) AS bare
    FROM batch_values
    WHERE part_no > 0
    GROUP BY folder, file_name, order_position, part_no
)
