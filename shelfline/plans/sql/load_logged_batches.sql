SELECT etl_id AS crawl_etl_id, batch_id, r.file_name, if(records IS NULL, 'failed', 'success') AS status,
    coalesce(len(records), 0) AS records_inserted
FROM $batch_replay_files r
LEFT JOIN $file_record_lists f ON r.file_name = f.file_name AND NOT is_wrapped
WHERE process_id = 1
