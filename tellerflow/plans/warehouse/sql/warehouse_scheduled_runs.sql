WITH runs AS (FROM run_windows WHERE run_state = 'success'),
extracted AS (
    SELECT run_id, event_id, row_number() OVER (PARTITION BY event_id ORDER BY started_at, run_id) AS turn
    FROM runs JOIN stored_txns ON window_start <= timestamp AND timestamp < window_end
    WHERE ingestion_timestamp IS NULL OR ingestion_timestamp <= started_at
)
SELECT run_id, count(event_id) AS extracted_rows,
       count(*) FILTER (turn = 1 AND event_id NOT IN (SELECT event_id FROM warehouse_facts)) AS added_facts
FROM runs LEFT JOIN extracted USING (run_id)
GROUP BY run_id
