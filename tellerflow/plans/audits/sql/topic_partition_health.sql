WITH messages AS (SELECT 'raw' AS topic, * FROM raw_messages UNION ALL SELECT 'scored', * FROM scored_messages),
marked AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS step,
           count(msg_key) OVER (PARTITION BY topic, msg_partition, msg_key) AS key_messages
    FROM messages
)
SELECT topic, msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (step > 1) AS gap_count,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes, count(DISTINCT msg_key) AS distinct_keys,
       max(key_messages) AS top_key_messages
FROM marked
GROUP BY ALL
