SELECT slug, source, strftime(crawled_at, '%Y%m%d')::INTEGER AS date_key, product_name, brand, sale_price_vnd
FROM stg_products JOIN $product_slug_keys USING (row_id)
WHERE slug IS NOT NULL AND source IS NOT NULL AND crawled_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY slug, source, crawled_at::DATE ORDER BY crawled_at DESC, row_id) = 1
