SELECT row_id, product_id, version_no, s.sale_price_vnd - v.sale_price_vnd AS price_difference
FROM stg_products s LEFT JOIN $product_versions v
    ON v.product_name = trim(s.product_name, $white_space)
    AND effective_start <= s.crawled_at AND s.crawled_at < coalesce(effective_end, 'infinity')
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY effective_start DESC, product_id DESC) = 1
