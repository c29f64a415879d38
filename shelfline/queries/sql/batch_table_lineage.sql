WITH RECURSIVE steps AS (
    SELECT DISTINCT batch_id, source_table, target_table FROM $logged_runs
    WHERE status = 'success' AND source_table != '' AND target_table != ''
), walks AS (
    SELECT batch_id, source_table AS upstream, target_table AS downstream, 1 AS hops,
        count(*) OVER (PARTITION BY batch_id) AS longest
    FROM steps
    UNION
    SELECT w.batch_id, upstream, target_table, hops + 1, longest
    FROM walks w JOIN steps s ON s.batch_id = w.batch_id AND source_table = downstream
    WHERE hops < longest
)
SELECT batch_id, upstream, downstream, min(hops) AS hops FROM walks WHERE upstream != downstream GROUP BY ALL
