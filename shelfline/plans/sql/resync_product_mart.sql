WITH wanted AS (
    SELECT product_id, product_name,
        coalesce((SELECT min(brand_key) FROM dim_brand WHERE brand_name = brand), 0) AS brand_key,
        category, coalesce(sale_price_vnd, 0) AS price, chip AS cpu, ram, rom AS storage, os,
        screen_tech AS screen_size, battery, crawled_at AS date_collected, date_key,
        effective_end AS expired_dt
    FROM dim_product
), unchanged AS (
    FROM wanted INTERSECT FROM mart_product
)
SELECT *,
    CASE WHEN product_id IN (SELECT product_id FROM unchanged) THEN 'kept'
         WHEN product_id IN (SELECT product_id FROM mart_product) THEN 'updated'
         ELSE 'inserted' END AS action
FROM wanted
