SELECT etl_id AS replayed_etl_id, batch_id, f.* EXCLUDE (record, modified_at, is_wrapped)
FROM $batch_replay_files r JOIN $listed_records f ON r.file_name = f.file_name
WHERE process_id = 2 AND NOT is_wrapped
