WITH expired AS (
    SELECT order_id FROM order_lines GROUP BY order_id
    HAVING min(date_added) < TIMESTAMP '2017-12-15'
    EXCEPT
    SELECT order_id FROM open_lines WHERE NOT is_dispatched
), held AS (
    SELECT
        'contacts' AS store, order_id AS record_id, order_id, true AS is_readable,
        [*COLUMNS('^email$|_(forenames|surname|address_.|city|county|postcode|phone)$')] AS texts
    FROM order_contacts
    UNION ALL
    SELECT DISTINCT
        'shipments', shipment_id::VARCHAR, ship_options.invoice_number, true,
        [
            to_address.full_name, to_address.street1, to_address.street2, to_address.city,
            to_address.zip, to_address.phone
        ]
    FROM shipments
    UNION ALL
    SELECT
        'batches', file_name, order_id, is_readable,
        [
            replace(regexp_extract(element, '(?s)>(.*)<', 1), '<![CDATA[]]>', '')
            FOR element IN regexp_extract_all(
                regexp_extract(
                    string_split(xml_text, '<web_order>')[order_position + 1],
                    '(?s)<customer>(.*)</customer>', 1
                ),
                '(?s)<\w+>(<!\[CDATA\[.*?\]\]>|[^<])*</\w+>'
            )
            IF NOT regexp_matches(element, '^<\w*country')
        ]
    FROM batch_files
    LEFT JOIN batch_orders USING (folder, file_name)
    WHERE folder = 'sent'
), counted AS (
    SELECT
        *, CASE WHEN is_readable THEN coalesce(len([t FOR t IN texts IF t <> '']), 0) END AS filled
    FROM held
)
SELECT
    store, record_id, sum(filled)::BIGINT AS values_before,
    sum(filled * (expired.order_id IS NULL)::INTEGER)::BIGINT AS values_after
FROM counted
LEFT JOIN expired ON expired.order_id = counted.order_id
GROUP BY store, record_id
