WITH waiting AS (
    SELECT
        g.*,
        row_number() OVER (PARTITION BY proposed_sku ORDER BY g.product_id, g.variant_row_id)
            AS turn
    FROM generate_skus g
    JOIN catalogue_items i
        ON i.product_id = g.product_id AND i.variant_row_id IS NOT DISTINCT FROM g.variant_row_id
    WHERE coalesce(i.product_code, '') IN ('', '0')
),
tried AS (
    SELECT proposed_sku, unnest(generate_series(1, wanted + in_the_way)) AS number
    FROM (
        SELECT
            proposed_sku,
            count(*) AS wanted,
            (SELECT count(*) FROM sku_rows WHERE starts_with(sku, proposed_sku || '-'))
                AS in_the_way
        FROM waiting
        GROUP BY proposed_sku
    )
)
SELECT product_id, variant_row_id, proposed_sku, proposed_sku || '-' || number AS new_sku
FROM waiting
JOIN (
    SELECT *, row_number() OVER (PARTITION BY proposed_sku ORDER BY number) AS turn
    FROM tried
    WHERE NOT EXISTS (SELECT 1 FROM sku_rows WHERE sku = proposed_sku || '-' || number)
) USING (proposed_sku, turn)
