WITH newest_day AS (
    SELECT max(crawled_at)::DATE FROM stg_products
), caught_up AS MATERIALIZED (
    WITH staged AS (FROM stg_products WHERE crawled_at < (FROM newest_day)) FROM $merged_dimension
)
FROM (
    WITH dim_product AS (FROM caught_up),
        staged AS (FROM stg_products WHERE crawled_at >= (FROM newest_day))
    FROM $merged_dimension
)
WHERE greatest(crawled_at, effective_end) >= (FROM newest_day)
