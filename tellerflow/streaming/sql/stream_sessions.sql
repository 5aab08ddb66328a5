WITH marked AS (
    SELECT *,
           timestamp > lag(timestamp) OVER (PARTITION BY customer_id ORDER BY timestamp) + INTERVAL 30 MINUTE AS opens
    FROM stored_txns
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY timestamp) AS number FROM marked
)
SELECT customer_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS txn_count,
       count(*) FILTER (fraud_status = 'suspicious') AS suspicious_count
FROM numbered
GROUP BY customer_id, number
