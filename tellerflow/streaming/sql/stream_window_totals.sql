WITH counted AS (
    FROM pending_txns
    WHERE event_id IS NOT NULL AND timestamp IS NOT NULL AND currency IS NOT NULL AND abs(amount) < 1e15
    QUALIFY arrival_seq = min(arrival_seq) OVER (PARTITION BY event_id)
)
SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start, currency, count(*) AS txn_count,
       count(*) FILTER (fraud_status = 'suspicious') AS suspicious_count,
       sum(amount::VARCHAR::DECIMAL(19, 4)) AS total_amount
FROM counted
GROUP BY ALL
