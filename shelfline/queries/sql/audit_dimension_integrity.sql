WITH checked AS (
    SELECT v.product_name, count(*) AS versions, NOT bool_or(v.is_current) AS no_current,
        count(*) FILTER (v.is_current) > 1 AS many_current, bool_or(v.version_no != v.place) AS bad_numbering,
        bool_or(v.effective_end < v.effective_start) AS ends_before_start,
        bool_or(n.place IS NOT NULL AND v.effective_end IS DISTINCT FROM n.effective_start) AS not_contiguous,
        bool_or(v.is_current = (v.effective_end IS NOT NULL)) AS flag_mismatch
    FROM $product_versions v
    LEFT JOIN $product_versions n ON n.product_name = v.product_name AND n.place = v.place + 1
    GROUP BY ALL
)
SELECT product_name, problem, versions
FROM checked UNPIVOT (found FOR problem IN (
    no_current, many_current, bad_numbering, ends_before_start, not_contiguous, flag_mismatch))
WHERE found
