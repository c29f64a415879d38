WITH ended AS (
    FROM $logged_runs WHERE status = 'success' AND end_time IS NOT NULL
), last_load AS (
    FROM ended WHERE process_id = 4 ORDER BY end_time DESC, etl_id DESC LIMIT 1
), due AS (
    SELECT 1 FROM last_load l JOIN $changed_warehouse_tables c USING (batch_id)
    WHERE c.target_table = 'dim_product' AND is_changed
        AND NOT EXISTS (FROM ended e WHERE e.process_id = 5 AND e.end_time >= l.end_time)
), extracted AS (
    FROM $extract_changed_products WHERE EXISTS (FROM due)
)
SELECT *, 'kept' AS action FROM mart_product ANTI JOIN extracted USING (product_id)
UNION ALL
SELECT *, if(product_id IN (SELECT product_id FROM mart_product), 'updated', 'inserted') FROM extracted
