SELECT listing_id,
    CASE WHEN coalesce(squeezed, '') = '' THEN 'unknown'
         WHEN squeezed LIKE '%cellphones%' THEN 'cellphones'
         WHEN squeezed LIKE '%thegioididong%' THEN 'tgdd' ELSE squeezed END AS source_key,
    * EXCLUDE (listing_id, crawl_date, created_at, squeezed)
FROM (SELECT *, replace(lower(source), ' ', '') AS squeezed FROM raw_listings)
