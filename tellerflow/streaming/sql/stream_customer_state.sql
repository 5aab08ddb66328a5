SELECT customer_id, currency, count(*) AS txn_count, sum(amount) AS total_amount,
       count(*) FILTER (fraud_status = 'suspicious') AS suspicious_count,
       last(event_id ORDER BY timestamp, event_id) AS last_event_id, max(timestamp) AS last_timestamp,
       last(location ORDER BY timestamp, event_id) AS last_location
FROM stored_txns
GROUP BY ALL
