SELECT event_id, timestamp, customer_id, amount, currency, from_account, to_account, transaction_type, device_id,
       ip_address, location, authentication_method, is_international, source_platform, fraud_status,
       fraud_detection_reason, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS ingestion_timestamp
FROM ({{checked_messages}}) ANTI JOIN stored_txns USING (event_id)
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, msg_partition, msg_offset) = 1
