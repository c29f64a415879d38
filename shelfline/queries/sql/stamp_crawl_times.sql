WITH landed AS (FROM raw_listings)
SELECT listing_id, crawled_at, date_key, crawled_at IS NOT NULL AS is_readable FROM $stamped_listings
