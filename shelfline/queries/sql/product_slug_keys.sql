WITH segments AS (
    SELECT DISTINCT row_id, product_name, regexp_replace(
        string_split(rtrim(regexp_extract(url, '^[^?#]*'), '/'), '/')[-1], '\.[^.]*$', '') AS segment
    FROM stg_products
), slugged AS (
    SELECT row_id, [nullif(trim(regexp_replace(
        strip_accents(replace(lower(text), 'đ', 'd')), '[^a-z0-9]+', '-', 'g'), '-'), '')
        FOR text IN [segment, product_name]] AS slugs
    FROM segments
)
SELECT row_id, coalesce(slugs[1], slugs[2]) AS slug,
    CASE WHEN slugs[1] IS NOT NULL THEN 'url' WHEN slugs[2] IS NOT NULL THEN 'name' END AS made_from
FROM slugged
