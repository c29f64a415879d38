WITH staged AS (FROM stg_products)
SELECT product_name, row_id, current_product_id, change_type, next_version_no FROM $staged_changes
