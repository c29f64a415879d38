SELECT DISTINCT landing_day, * EXCLUDE (listing_id, crawl_date, created_at, retailer, landing_day, is_junk)
FROM $judged_listings WHERE NOT is_junk
