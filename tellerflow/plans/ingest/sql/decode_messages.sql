WITH messages AS (FROM raw_messages)
SELECT msg_partition, msg_offset,
       coalesce(unreadable, if(list_has_any(mistyped, raw_fields), 'bad_type', 'ok')) AS decode_state,
       event_id, timestamp, customer_id, amount, currency, from_account, to_account, transaction_type, device_id,
       ip_address, location, authentication_method, is_international, source_platform
FROM ({{typed_payloads}})
