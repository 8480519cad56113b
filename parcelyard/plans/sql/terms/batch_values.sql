-- The first text of each element that is read back: part 0 is the order, the others its products.
SELECT
    * EXCLUDE (raw),
    CASE WHEN raw LIKE '<![CDATA[%' THEN raw[10:-4] ELSE
        replace(replace(replace(replace(replace(
            raw, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', chr(39)), '&amp;', '&')
    END AS content
FROM (
    SELECT
        * EXCLUDE (part),
        regexp_extract(part, '(?s)<' || element || '>(.*?)</' || element || '>', 1) AS raw
    FROM (
        SELECT
            *,
            unnest(['order_id', 'order_date', 'grand_total_inc', 'reference', 'quantity'])
                AS element
        FROM (
            SELECT
                * EXCLUDE (parts),
                generate_subscripts(parts, 1) - 1 AS part_no,
                unnest(parts) AS part
            FROM (
                SELECT
                    folder, file_name, written_at,
                    generate_subscripts(documents, 1)::INTEGER AS order_position,
                    string_split(unnest(documents), '<product>') AS parts
                FROM (
                    SELECT
                        *,
                        regexp_extract_all(xml_text, '(?s)<web_order>(.*?)</web_order>', 1)
                            AS documents
                    FROM batch_files
                    WHERE is_readable
                )
            )
        )
    )
)
