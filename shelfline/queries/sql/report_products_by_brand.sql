SELECT brand_name, count(*) AS products,
    (row_number() OVER (ORDER BY count(*) DESC, brand_name))::INTEGER AS place
FROM mart_product JOIN dim_brand USING (brand_key) WHERE brand_name IS NOT NULL GROUP BY brand_name
