-- Each event's latest review that reached a decision.
SELECT event_id, last(is_fraud ORDER BY reviewed_at, review_id) AS is_fraud
FROM fraud_reviews
WHERE is_fraud IS NOT NULL
GROUP BY event_id
