WITH days AS (
    SELECT process_id, start_time::DATE AS run_day, count(*) AS runs,
        count(*) FILTER (status = 'success') AS succeeded, count(*) FILTER (status = 'failed') AS failed,
        runs - succeeded - failed AS unfinished,
        sum(if(status = 'success', coalesce(records_inserted, 0) + coalesce(records_updated, 0), 0))::BIGINT
            AS records_written,
        list_sort(list(date_diff('microsecond', start_time, end_time) / 1e6)
                  FILTER (status = 'success' AND end_time >= start_time)) AS durations
    FROM $logged_runs GROUP BY process_id, run_day
)
SELECT * EXCLUDE (durations), durations[ceil(len(durations) / 2)::BIGINT] AS median_seconds,
    durations[ceil(95 * len(durations) / 100)::BIGINT] AS p95_seconds
FROM days
