WITH runs AS (
    SELECT *, lag(status) OVER (
        PARTITION BY batch_id, process_id, source_table, target_table ORDER BY start_time, etl_id) AS before
    FROM $logged_runs
), batches AS (
    SELECT batch_id, min(start_time) AS started_at, count(*) FILTER (before = 'failed') AS retries,
        coalesce(list(process_id) FILTER (status = 'success'), []) AS done,
        max(end_time) FILTER (status = 'success' AND process_id = 5) AS ended_at
    FROM runs GROUP BY ALL
)
SELECT batch_id, started_at, [p FOR p IN [1, 2, 3, 4, 5] IF NOT list_contains(done, p)][1] AS restart_process,
    retries,
    if(restart_process IS NULL, date_diff('microsecond', started_at, ended_at) / 1e6, NULL) AS lead_seconds
FROM batches
