WITH kept AS (
    SELECT s.* FROM $named_sightings s JOIN $current_versions c USING (product_name)
    WHERE s.crawled_at < c.effective_start
    QUALIFY row_number() OVER (PARTITION BY s.product_name, crawl_day ORDER BY s.crawled_at DESC, row_id) = 1
), timeline AS (
    SELECT *, trim(product_name, $white_space) AS name, $attribute_texts AS content
    FROM (SELECT * EXCLUDE (date_key) FROM dim_product
          UNION ALL BY NAME SELECT * EXCLUDE (date_key), crawled_at AS effective_start FROM kept)
), spliced AS (
    SELECT * FROM timeline
    QUALIFY product_id IS NOT NULL OR content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY name ORDER BY effective_start, version_no NULLS LAST, product_id)
), chained AS (
    SELECT *, count(row_id) OVER (PARTITION BY name) > 0 AS gains,
        (row_number() OVER history)::INTEGER AS number, lead(effective_start) OVER history AS next_start,
        max(product_id) OVER ()
            + row_number() OVER (PARTITION BY product_id ORDER BY name, effective_start) AS new_id
    FROM spliced
    WINDOW history AS (PARTITION BY name ORDER BY effective_start, version_no NULLS LAST, product_id)
)
SELECT coalesce(product_id, new_id) AS product_id, product_name, if(gains, number, version_no) AS version_no,
    row_id, sale_price_vnd, source, brand, effective_start,
    if(gains, next_start, effective_end) AS effective_end,
    if(gains, next_start IS NULL, is_current) AS is_current
FROM chained
