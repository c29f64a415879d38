SELECT product_name, source, crawl_day,
    first(sale_price_vnd ORDER BY crawled_at DESC, row_id) AS closing_price,
    min(sale_price_vnd) AS low_price, max(sale_price_vnd) AS high_price, count(*) AS sightings
FROM $priced_sightings GROUP BY ALL
