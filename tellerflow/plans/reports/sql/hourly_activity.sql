WITH events AS (SELECT *, date_trunc('hour', timezone('UTC', timestamp)) AS start FROM stored_txns),
hours AS (SELECT unnest(range(min(start)::DATE, max(start)::DATE + 1, INTERVAL 1 HOUR)) AS start FROM events),
counts AS (
    SELECT start, count(event_id) AS txn_count, count(*) FILTER (fraud_status = 'suspicious') AS suspicious_count
    FROM hours LEFT JOIN events USING (start)
    GROUP BY start
)
SELECT start::DATE AS full_date, hour(start)::SMALLINT AS hour_of_day, txn_count, suspicious_count,
       sum(suspicious_count) OVER last_day / nullif(sum(txn_count) OVER last_day, 0) AS suspicious_rate_24h
FROM counts
WINDOW last_day AS (ORDER BY start ROWS 23 PRECEDING)
