WITH counts AS (
    SELECT target_table, count(dimension) AS records_inserted, 0 AS records_updated
    FROM (VALUES ('dim_brand'), ('dim_category'), ('dim_source')) tables(target_table)
    LEFT JOIN $extend_lookup_dimensions ON dimension = target_table AND is_new
    GROUP BY ALL
    UNION ALL
    SELECT 'dim_product', count(next_version_no), count(*) FILTER (change_type = 'changed')
    FROM $classify_product_changes
    UNION ALL
    SELECT 'date_dims', 7670, 0
), last_transform AS (
    SELECT batch_id, status FROM $logged_runs WHERE process_id = 3
    ORDER BY start_time DESC, etl_id DESC LIMIT 1
)
SELECT target_table, batch_id, status, records_inserted, records_updated
FROM counts JOIN last_transform ON status = 'success'
