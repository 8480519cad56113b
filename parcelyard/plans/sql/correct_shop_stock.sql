WITH demand AS (
    SELECT sku, sum(quantity)::BIGINT AS units
    FROM pending_goods ANTI JOIN read_tracking_feed ON client_reference = order_id
    GROUP BY sku
), judged AS (
    SELECT
        sku, product_id, shop_stock AS old_stock,
        warehouse_stock - coalesce(units, 0) AS due,
        (
            SELECT count(*) FROM items WHERE stock_sku = r.sku AND is_digital IS DISTINCT FROM 'yes'
        ) AS holders
    FROM stock_reconciliation_by_sku r
    LEFT JOIN demand USING (sku)
    WHERE status IN ('ok', 'short', 'surplus')
        AND coalesce(warehouse_stock, 0) <> coalesce(shop_stock, 0) + coalesce(units, 0)
)
SELECT
    sku, product_id, old_stock,
    CASE WHEN abs(due) < 1e9 AND holders = 1 THEN due ELSE old_stock END AS new_stock,
    CASE
        WHEN due IS NULL OR abs(due) >= 1e9 THEN 'no_level'
        WHEN holders > 1 THEN 'shared_sku'
        ELSE 'corrected'
    END AS outcome
FROM judged
