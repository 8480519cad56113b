WITH held AS (
    SELECT sku, count(*) AS holders FROM update_skus WHERE sku NOT IN ('', '0') GROUP BY sku
)
SELECT
    u.target, u.target_id, u.old_sku, u.sku,
    coalesce(same.holders - 1, 0) AS other_holders,
    listed.sku IS NOT NULL AS known_to_warehouse,
    CASE WHEN heirs.sku IS NULL THEN coalesce(former.warehouse_stock, 0) ELSE 0 END
        AS stranded_stock
FROM update_skus u
LEFT JOIN held same ON same.sku = u.sku
LEFT JOIN held heirs ON heirs.sku = u.old_sku
LEFT JOIN read_stock_snapshot listed ON listed.sku = u.sku
LEFT JOIN read_stock_snapshot former ON former.sku = u.old_sku
WHERE u.outcome <> 'unchanged'
