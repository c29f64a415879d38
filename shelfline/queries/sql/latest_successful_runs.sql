WITH runs AS (FROM $logged_runs WHERE status = 'success'), newest AS (
    SELECT 'start_time' AS ordered_by, last(etl_id ORDER BY start_time, etl_id) AS etl_id
    FROM runs GROUP BY process_id
    UNION ALL
    SELECT 'end_time', last(etl_id ORDER BY end_time, etl_id)
    FROM runs WHERE end_time IS NOT NULL GROUP BY process_id
)
SELECT process_id, ordered_by, etl_id, batch_id, records_inserted, records_updated, start_time, end_time
FROM newest JOIN runs USING (etl_id)
