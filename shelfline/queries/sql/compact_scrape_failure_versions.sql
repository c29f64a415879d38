WITH contradictions AS (
    SELECT product_id FROM $version_cells WHERE value != 'Không tìm thấy'
    QUALIFY value != lag(value) OVER (PARTITION BY product_name, attribute ORDER BY place)
), numbered AS (
    SELECT *, count(*) FILTER (place = 1 OR product_id IN (FROM contradictions))
        OVER (PARTITION BY product_name ORDER BY place) AS real_no
    FROM $product_versions
)
SELECT first(product_id ORDER BY place) AS product_id, product_name, real_no::INTEGER AS version_no,
    first(effective_start ORDER BY place) AS effective_start,
    last(effective_end ORDER BY place) AS effective_end, last(is_current ORDER BY place) AS is_current,
    count(*) - 1 AS folded_versions
FROM numbered GROUP BY product_name, real_no
