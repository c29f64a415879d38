WITH staged AS (SELECT * RENAME (listing_id AS row_id) FROM $stage_listings)
SELECT brand AS brand_name, count(*) AS versions, count(*) FILTER (is_current) AS current_products
FROM $daily_versions GROUP BY ALL
