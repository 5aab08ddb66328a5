WITH wanted AS (SELECT * REPLACE (time_bucket(INTERVAL 1 MILLISECOND, timestamp) AS timestamp) FROM stored_txns),
compared AS (
    SELECT coalesce(w.event_id, f.event_id) AS event_id, w.amount, w.timestamp, count(f.event_id) AS rows_before,
           bool_or(w.customer_id <> f.customer_id OR w.amount <> f.amount OR w.currency <> f.currency
                   OR coalesce(w.transaction_type, '') <> f.transaction_type OR coalesce(w.location, '') <> f.location
                   OR w.fraud_status <> f.fraud_status OR w.timestamp <> f.timestamp) AS differs
    FROM wanted w FULL JOIN warehouse_facts f ON w.event_id = f.event_id
    GROUP BY ALL
)
SELECT event_id,
       CASE WHEN rows_before = 0 THEN 'insert' WHEN amount IS NULL THEN 'delete' WHEN differs THEN 'update'
            WHEN rows_before > 1 THEN 'deduplicate' END AS action,
       rows_before, amount, timestamp
FROM compared
WHERE action IS NOT NULL
