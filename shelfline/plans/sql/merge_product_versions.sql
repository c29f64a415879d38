WITH staged AS (FROM stg_products)
SELECT * EXCLUDE (crawled_at, date_key) FROM $merged_dimension
