WITH chained AS (
    SELECT *, (row_number() OVER history)::INTEGER AS number, lead(effective_start) OVER history AS next_start
    FROM dim_product
    WINDOW history AS (
        PARTITION BY trim(product_name, $white_space) ORDER BY effective_start, version_no, product_id)
)
SELECT product_id, product_name, number AS version_no, effective_start, next_start AS effective_end,
    next_start IS NULL AS is_current,
    number != chained.version_no OR next_start IS DISTINCT FROM chained.effective_end
        OR (next_start IS NULL) != chained.is_current AS is_repaired
FROM chained
