WITH messages AS (FROM raw_messages),
scored AS (
    SELECT * REPLACE (if({{is_drawn}}, 'suspicious', 'clean') AS fraud_status)
    FROM ({{typed_payloads}})
    WHERE list_has_all(names, raw_fields) AND NOT list_has_any(mistyped, raw_fields)
)
SELECT event_id, customer_id, amount, currency, transaction_type, location, fraud_status,
       time_bucket(INTERVAL 1 MILLISECOND, timestamp) AS timestamp, name, email
FROM scored JOIN bank_customers USING (customer_id)
WHERE ({{first_broken_rule}}) IS NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, msg_partition, msg_offset) = 1
