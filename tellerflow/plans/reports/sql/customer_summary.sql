WITH usual AS (
    SELECT customer_id, source_platform AS usual_platform
    FROM stored_txns
    WHERE source_platform IS NOT NULL
    GROUP BY customer_id, source_platform
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, source_platform) = 1
)
SELECT customer_id, name, count(event_id) AS txn_count,
       count(*) FILTER (fraud_status = 'suspicious') AS suspicious_count,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(DISTINCT timezone('UTC', timestamp)::DATE) AS active_days,
       count(DISTINCT nullif(device_id, '')) AS device_count, count(DISTINCT nullif(location, '')) AS location_count,
       usual_platform
FROM bank_customers LEFT JOIN stored_txns USING (customer_id) LEFT JOIN usual USING (customer_id)
GROUP BY ALL
