SELECT event_id, timestamp, customer_id, amount, currency, from_account, to_account, transaction_type, device_id,
       ip_address, location, authentication_method, is_international, fraud_status, fraud_detection_reason,
       source_platform, ingestion_timestamp
FROM ({{conform_with_defaults}}) JOIN scored_messages USING (msg_partition, msg_offset)
WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM bank_customers)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, msg_partition, msg_offset) = 1
