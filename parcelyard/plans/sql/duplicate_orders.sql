SELECT
    order_id,
    lag(order_id) OVER alike AS previous_order_id,
    date_sub('second', lag(placed_at) OVER alike, placed_at) AS gap_seconds,
    len(basket) AS goods_lines
FROM (
    SELECT
        order_id,
        list_sort(list({
            'product': product_id,
            'option': CASE WHEN option_id NOT IN ('', '0') THEN option_id END,
            'quantity': quantity
        })) AS basket
    FROM goods
    GROUP BY order_id
)
JOIN order_times USING (order_id)
JOIN (
    SELECT order_id, lower(trim(email, (SELECT characters FROM padding))) AS buyer
    FROM order_contacts
) USING (order_id)
WHERE buyer <> '' AND placed_at IS NOT NULL
WINDOW alike AS (PARTITION BY buyer, basket ORDER BY placed_at, order_id)
QUALIFY placed_at <= lag(placed_at) OVER alike + INTERVAL 30 MINUTE
