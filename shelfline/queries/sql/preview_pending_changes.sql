WITH staged AS (FROM stg_products)
SELECT (row_number() OVER (ORDER BY product_name))::INTEGER AS place, product_name, sale_price_vnd, brand,
    crawled_at, next_version_no AS version_no
FROM $staged_changes WHERE change_type IN ('new', 'changed') QUALIFY place <= 5
