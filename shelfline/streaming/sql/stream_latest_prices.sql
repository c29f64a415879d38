SELECT product_name, source, row_id, sale_price_vnd, url, crawled_at,
    min(crawled_at) OVER (PARTITION BY product_name, source) AS first_seen_at
FROM $priced_sightings
QUALIFY row_number() OVER (PARTITION BY product_name, source ORDER BY crawled_at DESC, row_id) = 1
