SELECT
    * EXCLUDE (in_catalogue, brand_id, category_id),
    CASE WHEN 'yes' IN (is_digital, is_pre_order) THEN 'NON-STOCK' ELSE 'STOCK' END
        AS stock_control_group
FROM entries
WHERE in_catalogue
