WITH landed AS (FROM raw_listings)
FROM $cleaned_listings
