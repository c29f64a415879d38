SELECT * FROM $priced_sightings
QUALIFY row_number() OVER (
    PARTITION BY product_name, source, crawl_day ORDER BY crawled_at DESC, row_id) = 1
