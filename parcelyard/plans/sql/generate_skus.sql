SELECT *, count(*) OVER (PARTITION BY proposed_sku) AS shared_by
FROM (
    SELECT
        product_id, variant_row_id,
        upper(replace(
            CASE WHEN category = 'Magazine' THEN 'MON-' || replace(description, ' ', '-')
            ELSE concat(
                CASE WHEN brand NOT IN ('', '0') THEN brand[1:3] || '-' END,
                array_to_string(list_transform(
                    string_split(replace(replace(parts[1], '& ', ''), '.', ''), ' '),
                    lambda word: word[1:3]
                ), ''),
                '-' || replace(parts[2], ' ', ''),
                '-' || replace(parts[3], ' ', '')
            ) END,
            'ß', 'SS'
        )) AS proposed_sku
    FROM (SELECT *, string_split(description, ' - ') AS parts FROM catalogue_items)
    JOIN entries USING (product_id)
)
