SELECT etl_id,
    CASE WHEN start_time IS NULL THEN 'no_start' WHEN end_time IS NULL THEN 'no_finish'
         WHEN status IS DISTINCT FROM 'success' THEN 'failed' WHEN end_time < start_time THEN 'clock_error'
         WHEN end_time > start_time + INTERVAL 1 HOUR THEN 'slow' END AS alert,
    batch_id, process_id, start_time, end_time
FROM $paired_events WHERE alert IS NOT NULL
