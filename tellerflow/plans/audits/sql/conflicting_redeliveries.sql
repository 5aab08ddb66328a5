WITH cells AS (
    FROM (SELECT event_id, COLUMNS(* EXCLUDE (event_id, arrival_seq, received_at))::VARCHAR FROM pending_txns)
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE event_id)))
),
differing AS (SELECT event_id, field FROM (SELECT DISTINCT * FROM cells) GROUP BY ALL HAVING count(*) > 1),
versions AS (SELECT DISTINCT * EXCLUDE (arrival_seq, received_at) FROM pending_txns)
SELECT event_id, count(*) AS copies, (SELECT count(*) FROM versions v WHERE v.event_id = p.event_id) AS versions,
       min(arrival_seq) AS first_arrival_seq, max(arrival_seq) AS last_arrival_seq,
       (SELECT list(field ORDER BY field) FROM differing d WHERE d.event_id = p.event_id) AS differing_fields
FROM pending_txns p SEMI JOIN differing USING (event_id)
GROUP BY event_id
