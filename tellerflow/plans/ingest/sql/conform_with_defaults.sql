WITH messages AS (FROM scored_messages),
in_cents AS (
    SELECT * REPLACE (lower(event_id) AS event_id, try_cast(number AS DECIMAL(12, 2)) AS amount,
                      if(list_contains(names, 'is_international'), is_international, false) AS is_international)
    FROM ({{typed_payloads}})
    WHERE regexp_full_match(event_id, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
)
SELECT msg_partition, msg_offset,
       event_id, timestamp, customer_id, amount, currency, from_account, to_account, transaction_type, device_id,
       ip_address, location, authentication_method, is_international, source_platform, fraud_status,
       fraud_detection_reason, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS ingestion_timestamp
FROM in_cents
WHERE NOT list_has_any(mistyped, scored_fields) AND timestamp IS NOT NULL AND amount IS NOT NULL
  AND length(currency) <= 3 AND coalesce(length(fraud_status), 0) <= 20 AND coalesce(length(source_platform), 0) <= 50
