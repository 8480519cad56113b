SELECT
    count(*) AS sku_count,
    count(*) FILTER (m.status = 'ok') AS ok_count,
    count(*) FILTER (m.status = 'mismatch') AS mismatch_count,
    count(*) FILTER (m.status = 'unknown_sku') AS unknown_count,
    mismatch_count + unknown_count AS discrepancy_count,
    coalesce(sum(gap) FILTER (m.status = 'mismatch' AND gap > 0), 0)::BIGINT AS surplus_units,
    coalesce(-sum(gap) FILTER (m.status = 'mismatch' AND gap < 0), 0)::BIGINT AS short_units,
    CASE WHEN discrepancy_count > 0 THEN 'warning' ELSE 'good' END AS status
FROM (
    SELECT *, coalesce(warehouse_stock, 0) - coalesce(shop_stock, 0) - coalesce(pending, 0) AS gap
    FROM stock_manifest
) m
