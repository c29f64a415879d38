SELECT product_id, product_name, brand_key, price, os, date_collected
FROM mart_product WHERE expired_dt IS NULL
