WITH first_rows AS (
    SELECT * REPLACE (trim(product_name, $white_space) AS product_name) FROM $stage_listings
    WHERE product_name IS NOT NULL
    QUALIFY listing_id = min(listing_id) OVER (PARTITION BY trim(product_name, $white_space))
), last_landing AS (
    SELECT status FROM $logged_runs WHERE target_table = 'general' ORDER BY etl_id DESC LIMIT 1
)
SELECT * EXCLUDE (effective_start, effective_end, is_current, version_no), false AS is_new
FROM dim_product
UNION ALL BY NAME
SELECT * EXCLUDE (listing_id, date_key), $day_number AS date_key, true AS is_new,
    (SELECT coalesce(max(product_id), 0) FROM dim_product)
        + row_number() OVER (ORDER BY product_name) AS product_id
FROM first_rows ANTI JOIN $product_versions v USING (product_name)
WHERE NOT EXISTS (FROM last_landing WHERE status IS DISTINCT FROM 'success')
