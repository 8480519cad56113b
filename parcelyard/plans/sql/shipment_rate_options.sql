SELECT shipment_id, tier_key, price_rank, rate_id, tier, max_weight, price, delivery
FROM paid_options JOIN requests USING (shipment_id)
WHERE NOT (free_shipping AND tier_key = 'free')
UNION ALL
SELECT shipment_id, 'free', 0, NULL, 'Free Shipping', NULL, 0, delivery
FROM paid_options JOIN requests USING (shipment_id)
WHERE free_shipping AND price_rank = 1
