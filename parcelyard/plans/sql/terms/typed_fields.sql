-- Every stored field value, also read as a number and as a time.
SELECT
    *,
    CASE WHEN regexp_full_match(bare, '-?[0-9]{1,9}(\.[0-9]{1,3})?')
        THEN try_cast(bare AS DECIMAL(12, 3)) END AS number,
    CASE WHEN strftime(try_cast(field_value AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field_value
            AND regexp_matches(field_value, '^[0-9]{4}-') AND field_value NOT LIKE '0000%'
        THEN try_cast(field_value AS TIMESTAMP) END AS moment
FROM (SELECT *, trim(field_value, (SELECT characters FROM padding)) AS bare FROM entry_fields)
