SELECT * FROM $product_versions WHERE is_current
QUALIFY product_id = max(product_id) OVER (PARTITION BY product_name)
