WITH first_uses AS (
    FROM stored_txns
    WHERE source_platform = 'Mobile App' AND device_id <> ''
    QUALIFY row_number() OVER (PARTITION BY customer_id, device_id ORDER BY timestamp, event_id) = 1
)
SELECT customer_id, device_id, event_id, timestamp,
       rank() OVER (PARTITION BY customer_id ORDER BY timestamp) - 1 AS known_devices,
       rank() OVER (PARTITION BY device_id ORDER BY timestamp) - 1 AS earlier_customers
FROM first_uses
QUALIFY known_devices >= 1
