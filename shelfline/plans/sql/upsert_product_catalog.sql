WITH arrivals AS (
    SELECT * EXCLUDE (date_key) FROM $current_versions WHERE product_name != ''
    UNION ALL BY NAME SELECT * EXCLUDE (date_key) FROM $named_sightings
)
SELECT url, product_name, sale_price_vnd, screen_tech, camera_back, camera_front, chip, sim,
    network_support, ram, rom, battery, os, ip_rating, source, brand, category, crawled_at, row_id,
    1 - count(product_id) OVER product AS records_inserted,
    count(*) OVER product - 1 AS records_updated
FROM arrivals
WINDOW product AS (PARTITION BY product_name)
QUALIFY row_id IS NOT DISTINCT FROM max(row_id) OVER product
