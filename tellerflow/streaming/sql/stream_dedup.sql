SELECT *
FROM pending_txns
WHERE event_id IS NOT NULL
QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY event_id)
