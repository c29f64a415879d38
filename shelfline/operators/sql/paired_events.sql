-- Each run's earliest start and latest finish message.
WITH starts AS (
    SELECT * FROM etl_events WHERE event_type = 'start'
    QUALIFY row_number() OVER (PARTITION BY etl_id ORDER BY event_time, event_id) = 1
), finishes AS (
    SELECT * FROM etl_events WHERE event_type = 'finish'
    QUALIFY row_number() OVER (PARTITION BY etl_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT etl_id, s.batch_id, s.process_id, s.source_table, s.target_table,
    coalesce(f.records_inserted, 0) AS records_inserted, coalesce(f.records_updated, 0) AS records_updated,
    coalesce(f.records_skipped, 0) AS records_skipped, f.error_message,
    lower(trim(f.status, $white_space)) AS status, s.event_time AS start_time, f.event_time AS end_time
FROM starts s FULL JOIN finishes f USING (etl_id)
