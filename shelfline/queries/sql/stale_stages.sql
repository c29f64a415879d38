WITH ends AS (
    SELECT batch_id, process_id, max(end_time) AS ended FROM $logged_runs WHERE status = 'success'
    GROUP BY GROUPING SETS ((batch_id, process_id), (process_id))
), stages AS (
    SELECT batch_id, unnest([2, 3, 4, 5]) AS process_id FROM (SELECT batch_id FROM etl_log UNION SELECT NULL)
)
SELECT s.batch_id, s.process_id, up.ended AS upstream_end, own.ended AS own_end,
    up.ended IS NOT NULL AND (own.ended IS NULL OR own.ended < up.ended) AS is_stale
FROM stages s
LEFT JOIN ends up ON up.batch_id IS NOT DISTINCT FROM s.batch_id AND up.process_id = s.process_id - 1
LEFT JOIN ends own ON own.batch_id IS NOT DISTINCT FROM s.batch_id AND own.process_id = s.process_id
