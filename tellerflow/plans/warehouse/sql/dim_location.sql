SELECT location, ip_address, device_id
FROM stored_txns
WHERE location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location ORDER BY timestamp, event_id) = 1
