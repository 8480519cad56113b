SELECT
    file_name, line_no, target, target_id, new_sku,
    CASE
        WHEN NOT wins THEN 'superseded'
        WHEN count(row_id) = 0 AND target = 'variant' THEN 'no_match'
        WHEN count(row_id) = 0 THEN 'insert'
        WHEN bool_and(sku IS NOT DISTINCT FROM new_sku) THEN 'unchanged'
        ELSE 'update'
    END AS outcome,
    count(row_id) AS matched_rows
FROM change_records
LEFT JOIN sku_rows USING (target, target_id)
GROUP BY file_name, line_no, target, target_id, new_sku, wins
