SELECT listing_id, $brand_in_name AS brand, $category_in_name AS category FROM raw_listings
