WITH RECURSIVE pairs AS (
    SELECT DISTINCT product_name, nullif(regexp_extract(trim(url, $white_space), '^[^?#]*'), '') AS url
    FROM $named_sightings WHERE product_name != 'Không tìm thấy'
), reached AS (
    SELECT product_name, product_name AS other FROM pairs
    UNION
    SELECT r.product_name, b.product_name
    FROM reached r JOIN pairs a ON a.product_name = r.other JOIN pairs b ON b.url = a.url
)
SELECT r.product_name, min(other) AS canonical_name, count(DISTINCT other) AS group_names,
    count(DISTINCT url) AS group_urls
FROM reached r JOIN pairs p ON p.product_name = other GROUP BY ALL
