-- Each staged row that has a name, once, with the name stripped.
SELECT DISTINCT * REPLACE (trim(product_name, $white_space) AS product_name),
    crawled_at::DATE AS crawl_day
FROM stg_products
WHERE trim(product_name, $white_space) != ''
