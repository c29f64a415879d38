WITH staged AS (FROM stg_products)
FROM $daily_versions
