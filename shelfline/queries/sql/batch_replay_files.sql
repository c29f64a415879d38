SELECT batch_id, process_id,
    (row_number() OVER (PARTITION BY batch_id, process_id ORDER BY start_time DESC, etl_id DESC))::INTEGER
        AS place,
    etl_id, named AS file_name, f.file_name IS NOT NULL AS file_exists
FROM (SELECT *, if(process_id = 1, target_table, source_table) AS named FROM $logged_runs)
LEFT JOIN crawl_files f ON f.file_name = named
WHERE process_id IN (1, 2) AND status = 'success' QUALIFY place <= 2
