-- The first name and the first zone that each country code has.
SELECT
    country_code,
    arg_min(country_name, entry_id) FILTER (country_name IS NOT NULL) AS country_name,
    arg_min(zone_code, entry_id) FILTER (zone_code IS NOT NULL) AS zone_code
FROM shipping_countries
GROUP BY country_code
