WITH messages AS (FROM raw_messages)
SELECT msg_partition, msg_offset, received_at, coalesce(encode(customer_id), msg_key) AS msg_key, payload
FROM ({{typed_payloads}})
