-- The rates that lack nothing.
SELECT r.*, t.entry_name AS tier, lower(t.entry_name) AS tier_key, e.entry_name AS delivery
FROM shipping_rates r
JOIN lookup_entries t ON t.entry_id = r.tier_id AND t.entry_kind = 'tier'
JOIN lookup_entries e ON e.entry_id = r.estimate_id AND e.entry_kind = 'estimate'
WHERE r.zone_code IS NOT NULL AND r.max_weight IS NOT NULL AND r.price IS NOT NULL
    AND t.entry_name IS NOT NULL AND e.entry_name IS NOT NULL
