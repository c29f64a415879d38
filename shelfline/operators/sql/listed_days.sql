-- The days on which each retailer listed each product.
SELECT DISTINCT product_name, source, crawl_day
FROM $named_sightings
WHERE source IS NOT NULL AND crawled_at IS NOT NULL
