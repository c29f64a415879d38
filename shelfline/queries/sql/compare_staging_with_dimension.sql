WITH days AS (
    SELECT product_name, crawl_day, $attribute_texts AS texts FROM $named_sightings
    WHERE crawled_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_name, crawl_day ORDER BY crawled_at DESC, row_id) = 1
)
SELECT crawl_day, count(*) AS total_stg, (SELECT count(*) FROM dim_product WHERE is_current) AS dim_current,
    count(*) FILTER (product_id IS NULL) AS new_records,
    count(*) FILTER (d.texts != c.texts) AS changed_records, changed_records AS expire_candidates,
    count(*) FILTER (d.texts = c.texts) AS unchanged
FROM days d LEFT JOIN $current_versions c USING (product_name) GROUP BY crawl_day
