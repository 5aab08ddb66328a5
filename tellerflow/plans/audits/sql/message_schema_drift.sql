WITH messages AS (SELECT 'raw' AS topic, * FROM raw_messages UNION ALL SELECT 'scored', * FROM scored_messages),
fields AS (SELECT *, unnest(names) AS field_name FROM ({{typed_payloads}}))
SELECT topic, field_name,
       CASE json_type(body, '/' || field_name)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
       count(*) AS message_count, min(received_at) AS first_seen, max(received_at) AS last_seen,
       list_contains(if(topic = 'raw', raw_fields, scored_fields), field_name) AS declared
FROM fields
GROUP BY ALL
