SELECT event_id, timestamp, ingestion_timestamp, count(run_id) AS covering_runs,
       CASE WHEN bool_or(run_state = 'success') THEN 'late' WHEN count(run_id) > 0 THEN 'run_failed'
            ELSE 'no_run' END AS cause
FROM stored_txns ANTI JOIN warehouse_facts USING (event_id)
LEFT JOIN run_windows ON window_start <= timestamp AND timestamp < window_end
GROUP BY event_id, timestamp, ingestion_timestamp
HAVING count(*) FILTER (run_state = 'success' AND coalesce(ingestion_timestamp <= started_at, true)) = 0
