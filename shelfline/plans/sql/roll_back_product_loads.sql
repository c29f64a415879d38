WITH marked AS (
    SELECT *, TIMESTAMP '2025-09-01' AS cutoff, trim(product_name, $white_space) AS name
    FROM dim_product
), remaining AS (
    SELECT *,
        row_number() OVER (PARTITION BY name ORDER BY version_no DESC, product_id DESC) = 1
        AND coalesce(
            effective_end >= cutoff, name IN (SELECT name FROM marked WHERE effective_start >= cutoff)
        ) AS is_reopened
    FROM marked WHERE effective_start < cutoff
)
SELECT d.product_id, d.product_name, version_no, effective_start,
    if(is_reopened, NULL, effective_end) AS effective_end, is_current OR is_reopened AS is_current,
    is_reopened, m.product_id IS NOT NULL AS in_mart, if(is_reopened, NULL, expired_dt) AS expired_dt
FROM remaining d LEFT JOIN mart_product m USING (product_id)
