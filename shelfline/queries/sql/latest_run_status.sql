WITH runs AS $logged_runs, newest AS (
    SELECT 'target' AS scope, target_table AS subject, max(etl_id) AS etl_id
    FROM runs WHERE target_table IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'process', process_id::VARCHAR, last(etl_id ORDER BY start_time, etl_id) FROM runs GROUP BY ALL
    UNION ALL
    SELECT 'batch', batch_id, last(etl_id ORDER BY start_time, etl_id)
    FROM runs WHERE process_id = 3 GROUP BY ALL
)
SELECT scope, subject, etl_id, batch_id, start_time, status, coalesce(status = 'success', false) AS succeeded
FROM newest JOIN runs USING (etl_id)
