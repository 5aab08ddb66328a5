SELECT t.event_id, customer_id, timestamp, review_id, reviewed_at, is_fraud
FROM stored_txns t LEFT JOIN fraud_reviews r
  ON t.event_id = r.event_id AND reviewed_at BETWEEN timestamp AND timestamp + INTERVAL 168 HOUR
WHERE fraud_status = 'suspicious'
