-- The written batches. SQL has no XML parser, so a file counts as readable if it is not cut off.
SELECT DISTINCT
    *,
    coalesce(regexp_full_match(
        xml_text, '(?s)(<\?xml[^>]*>)?\s*(<web_orders>.*</web_orders>|<web_orders/>)\s*'
    ), false) AS is_readable
FROM order_batches
WHERE folder IN ('outbox', 'sent')
