SELECT msg_partition, msg_offset, reason, octet_length(payload) AS payload_bytes
FROM ({{checked_messages}})
WHERE reason IS NOT NULL
