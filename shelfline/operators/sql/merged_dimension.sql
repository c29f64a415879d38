-- The dimension after `staged` is merged into it.
WITH changes AS $staged_changes
SELECT d.* REPLACE (coalesce(takes_effect, effective_end) AS effective_end,
                    is_current AND takes_effect IS NULL AS is_current)
FROM dim_product d LEFT JOIN changes ON product_id = current_product_id AND change_type = 'changed'
UNION ALL BY NAME
SELECT * EXCLUDE (row_id, date_key, texts, takes_effect, current_product_id, change_type, next_version_no),
    (SELECT coalesce(max(product_id), 0) FROM dim_product)
        + row_number() OVER (ORDER BY product_name) AS product_id,
    $day_number AS date_key, takes_effect AS effective_start, true AS is_current,
    next_version_no AS version_no
FROM changes WHERE change_type IN ('new', 'changed')
