-- The history that the rows of `staged` make, day by day.
WITH days AS (
    SELECT * REPLACE (trim(product_name, $white_space) AS product_name), $attribute_texts AS texts
    FROM staged
    WHERE trim(product_name, $white_space) != '' AND crawled_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trim(product_name, $white_space), crawled_at::DATE
                               ORDER BY crawled_at DESC, row_id) = 1
), openers AS (
    SELECT * FROM days
    QUALIFY texts IS DISTINCT FROM lag(texts) OVER (PARTITION BY product_name ORDER BY crawled_at)
)
SELECT row_number() OVER (ORDER BY crawled_at::DATE, product_name) AS product_id, product_name,
    (row_number() OVER history)::INTEGER AS version_no, row_id, sale_price_vnd, source, brand,
    crawled_at AS effective_start, lead(crawled_at) OVER history AS effective_end,
    lead(crawled_at) OVER history IS NULL AS is_current
FROM openers
WINDOW history AS (PARTITION BY product_name ORDER BY crawled_at)
