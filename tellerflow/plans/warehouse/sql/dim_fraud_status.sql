SELECT fraud_status, fraud_detection_reason
FROM stored_txns
WHERE fraud_status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fraud_status ORDER BY timestamp, event_id) = 1
