WITH loads AS (
    FROM $logged_runs WHERE process_id = 4 AND status = 'success'
    QUALIFY row_number() OVER (
        PARTITION BY batch_id, target_table ORDER BY end_time DESC NULLS LAST, etl_id DESC) = 1
)
SELECT batch_id, target_table, etl_id,
    coalesce(records_inserted, 0) + coalesce(records_updated, 0) AS records_changed,
    records_changed > 0 AS is_changed
FROM (SELECT DISTINCT batch_id, unnest(['dim_brand', 'date_dims', 'dim_product']) AS target_table FROM etl_log)
LEFT JOIN loads USING (batch_id, target_table)
