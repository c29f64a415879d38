SELECT etl_id, batch_id, process_id,
    if(process_id > 0, ['extract', 'load_staging', 'transform', 'load_dwh', 'load_datamarts'][process_id],
       NULL) AS stage,
    source_table, target_table, records_inserted, records_updated, records_skipped,
    if(length(error_message) > 100, error_message[:97] || '...', error_message) AS error_message,
    if(end_time IS NULL, 'started', status) AS status, start_time, end_time
FROM $paired_events
WHERE start_time IS NOT NULL
    AND (process_id = 5 AND status = 'success' AND records_inserted = 0 AND records_updated = 0) IS NOT TRUE
