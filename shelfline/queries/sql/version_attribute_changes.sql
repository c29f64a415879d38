SELECT product_id, attribute, lag(product_id) OVER history AS previous_product_id,
    lag(value) OVER history AS old_value, value AS new_value, effective_start AS changed_at
FROM $version_cells
WINDOW history AS (PARTITION BY product_name, attribute ORDER BY place)
QUALIFY place > 1 AND old_value IS DISTINCT FROM new_value
