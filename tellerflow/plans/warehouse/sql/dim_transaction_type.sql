SELECT transaction_type, authentication_method, is_international, source_platform
FROM stored_txns
WHERE transaction_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_type ORDER BY timestamp, event_id) = 1
