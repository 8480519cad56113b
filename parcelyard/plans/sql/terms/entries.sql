-- One row per entry of the field store, in the catalogue or not.
SELECT e.*, b.entry_name AS brand, c.entry_name AS category
FROM (
    SELECT
        entry_id AS product_id,
        bool_or(field_id = 75) AS in_catalogue,
        max(field_value) FILTER (field_id = 75) AS product_name,
        max(field_value) FILTER (field_id = 1849) AS sku,
        max(field_value) FILTER (field_id = 1693) AS isbn,
        max(field_value) FILTER (field_id = 1675) AS is_digital,
        max(field_value) FILTER (field_id = 1191) AS is_pre_order,
        max(field_value) FILTER (field_id = 964) AS is_vat_free,
        round(max(number) FILTER (field_id = 761), 2)::DECIMAL(18, 2) AS price,
        round(max(number) FILTER (field_id = 1287), 2)::DECIMAL(18, 2) AS cost_price,
        trunc(max(number) FILTER (field_id = 764))::BIGINT AS stock_level,
        max(number) FILTER (field_id = 815) AS weight,
        max(number) FILTER (field_id = 1851) AS width,
        max(number) FILTER (field_id = 1852) AS height,
        max(number) FILTER (field_id = 1853) AS depth,
        max(moment) FILTER (field_id = 619) AS available_from,
        max(field_value) FILTER (field_id = 1695) AS brand_id,
        max(field_value) FILTER (field_id = 642) AS category_id
    FROM typed_fields
    GROUP BY entry_id
) e
LEFT JOIN lookup_entries b ON b.entry_id = e.brand_id AND b.entry_kind = 'brand'
LEFT JOIN lookup_entries c ON c.entry_id = e.category_id AND c.entry_kind = 'category'
