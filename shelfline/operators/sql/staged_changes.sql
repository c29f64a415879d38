-- The newest row of each name in `staged`, compared with the dimension.
WITH newest AS (
    SELECT * REPLACE (trim(product_name, $white_space) AS product_name), $attribute_texts AS texts,
        coalesce(crawled_at, TIMESTAMP '2026-01-05') AS takes_effect
    FROM staged
    WHERE trim(product_name, $white_space) != ''
    QUALIFY row_number() OVER (
        PARTITION BY trim(product_name, $white_space) ORDER BY crawled_at DESC NULLS LAST, row_id) = 1
)
SELECT n.*, c.product_id AS current_product_id,
    CASE WHEN c.product_id IS NULL THEN 'new' WHEN n.texts = c.texts THEN 'unchanged'
         WHEN takes_effect < c.effective_start THEN 'late' ELSE 'changed' END AS change_type,
    CASE change_type WHEN 'new' THEN 1 WHEN 'changed' THEN c.version_no + 1 END AS next_version_no
FROM newest n LEFT JOIN $current_versions c USING (product_name)
