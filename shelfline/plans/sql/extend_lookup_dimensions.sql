WITH seen AS (
    SELECT 'dim_brand' AS dimension, brand AS member_name FROM stg_products
    UNION SELECT 'dim_category', category FROM stg_products
    UNION SELECT 'dim_source', source FROM stg_products
    EXCEPT SELECT 'dim_brand', brand_name FROM dim_brand
)
SELECT 'dim_brand' AS dimension, brand_key AS member_key, brand_name AS member_name, false AS is_new
FROM dim_brand
UNION ALL
SELECT dimension,
    if(dimension = 'dim_brand', (SELECT coalesce(max(brand_key), 0) FROM dim_brand), 0)
        + row_number() OVER (PARTITION BY dimension ORDER BY member_name),
    member_name, true
FROM seen WHERE member_name IS NOT NULL
