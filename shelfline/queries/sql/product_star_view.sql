SELECT product_id, product_name, price, cpu, ram, storage, os, brand_name,
    if(date_key BETWEEN 1 AND 7670, DATE '2004-12-31' + date_key, NULL) AS full_date
FROM mart_product LEFT JOIN dim_brand USING (brand_key)
