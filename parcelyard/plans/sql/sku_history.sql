WITH applied AS (
    SELECT target, target_id, new_sku AS sku, received_at, file_name, line_no
    FROM change_records
    WHERE target = 'product' OR target_id IN (SELECT option_id FROM product_variants)
),
listed AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY target, target_id ORDER BY received_at NULLS FIRST, file_name, line_no
        ) AS place
    FROM (
        SELECT * FROM applied
        UNION ALL BY NAME
        SELECT target, target_id, sku
        FROM sku_rows SEMI JOIN applied USING (target, target_id)
        QUALIFY row_number() OVER (PARTITION BY target, target_id ORDER BY row_id DESC) = 1
    )
    WHERE sku IS NOT NULL
)
SELECT
    target, target_id, (row_number() OVER in_turn)::INTEGER AS version_no, sku,
    received_at AS valid_from, lead(received_at) OVER in_turn AS valid_to
FROM (
    SELECT * FROM listed
    QUALIFY sku IS DISTINCT FROM lag(sku) OVER (PARTITION BY target, target_id ORDER BY place)
)
WINDOW in_turn AS (PARTITION BY target, target_id ORDER BY place)
