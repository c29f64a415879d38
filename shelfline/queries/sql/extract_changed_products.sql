WITH cutoff AS (SELECT max(date_collected) FROM mart_product)
SELECT product_id, product_name,
    coalesce((SELECT min(brand_key) FROM dim_brand WHERE brand_name = brand), 0) AS brand_key, category,
    coalesce(sale_price_vnd, 0) AS price, chip AS cpu, ram, rom AS storage, os, screen_tech AS screen_size,
    battery, crawled_at AS date_collected, date_key, effective_end AS expired_dt
FROM dim_product
WHERE (FROM cutoff) IS NULL OR greatest(crawled_at, effective_end) >= (FROM cutoff)
