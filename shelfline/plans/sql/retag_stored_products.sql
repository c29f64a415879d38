WITH tags AS (
    SELECT product_id, $brand_in_name AS new_brand, $category_in_name AS new_category,
        brand AS old_brand, category AS old_category
    FROM dim_product
), brand_keys AS (
    SELECT brand_name, min(brand_key) AS new_key FROM dim_brand GROUP BY brand_name
    UNION ALL
    SELECT new_brand,
        (SELECT coalesce(max(brand_key), 0) FROM dim_brand) + row_number() OVER (ORDER BY new_brand)
    FROM (SELECT new_brand FROM tags EXCEPT SELECT brand_name FROM dim_brand)
)
SELECT t.product_id, new_brand AS brand, new_category AS category, new_key AS brand_key,
    old_brand IS DISTINCT FROM new_brand OR old_category IS DISTINCT FROM new_category AS is_retagged,
    CASE WHEN m.product_id IS NOT NULL
        THEN m.brand_key IS DISTINCT FROM new_key OR m.category IS DISTINCT FROM new_category
    END AS mart_changed
FROM tags t JOIN brand_keys ON brand_name = new_brand LEFT JOIN mart_product m USING (product_id)
