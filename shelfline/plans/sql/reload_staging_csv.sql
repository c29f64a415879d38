SELECT DISTINCT * FROM stg_products
