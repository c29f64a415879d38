SELECT product_name, crawl_day, count(*) AS sources,
    first(source ORDER BY sale_price_vnd, source) AS cheapest_source, min(sale_price_vnd) AS min_price,
    first(source ORDER BY sale_price_vnd DESC, source) AS dearest_source, max(sale_price_vnd) AS max_price,
    max_price::DOUBLE / min_price::DOUBLE AS price_ratio
FROM $closing_prices GROUP BY product_name, crawl_day HAVING count(*) > 1
