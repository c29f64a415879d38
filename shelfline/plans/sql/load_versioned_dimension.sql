WITH landed AS (
    SELECT *, row_number() OVER (ORDER BY file_name, position) AS listing_id,
        NULL::VARCHAR AS crawl_date, modified_at AS created_at
    FROM $file_listings
), staged AS (
    SELECT * RENAME (listing_id AS row_id) FROM $cleaned_listings
)
FROM $merged_dimension
