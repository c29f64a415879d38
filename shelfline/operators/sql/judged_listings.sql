-- The landed rows with their retailer, and whether their name is junk.
SELECT *, nullif(trim(source, $white_space), '') AS retailer, created_at::DATE AS landing_day,
    coalesce(trim(product_name, $white_space), '') = '' OR product_name = 'Không tìm thấy' AS is_junk
FROM raw_listings
