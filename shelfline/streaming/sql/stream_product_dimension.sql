WITH landed AS (
    SELECT *, row_number() OVER (ORDER BY file_name, position) AS listing_id,
        NULL::VARCHAR AS crawl_date, modified_at AS created_at
    FROM $file_listings WHERE file_name GLOB '*_*_*.json' AND NOT is_wrapped
), counted AS (
    SELECT * REPLACE (trim(product_name, $white_space) AS product_name), $attribute_texts AS texts
    FROM $cleaned_listings WHERE product_name IS NOT NULL
    QUALIFY listing_id = min(listing_id) OVER (PARTITION BY trim(product_name, $white_space), crawled_at)
), openers AS (
    FROM counted
    QUALIFY texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY product_name ORDER BY crawled_at)
)
SELECT product_name, (row_number() OVER history)::INTEGER AS version_no, sale_price_vnd, source, brand,
    crawled_at AS effective_start, lead(crawled_at) OVER history AS effective_end,
    effective_end IS NULL AS is_current
FROM openers WINDOW history AS (PARTITION BY product_name ORDER BY crawled_at)
