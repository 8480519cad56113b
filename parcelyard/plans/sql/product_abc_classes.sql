SELECT
    * EXCLUDE (all_picks),
    CASE WHEN picks_ahead < 0.8 * all_picks THEN 'A' WHEN picks_ahead < 0.95 * all_picks THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT
        *,
        row_number() OVER by_picks AS pick_rank,
        (sum(picks) OVER by_picks - picks)::BIGINT AS picks_ahead,
        (sum(picks) OVER ())::BIGINT AS all_picks
    FROM (
        SELECT product_id, count(*) AS picks, sum(quantity)::BIGINT AS units
        FROM goods
        WHERE quantity > 0 AND product_id IS NOT NULL AND NOT is_pseudo
        GROUP BY product_id
    )
    WINDOW by_picks AS (ORDER BY picks DESC, product_id)
)
