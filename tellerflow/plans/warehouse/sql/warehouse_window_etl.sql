SELECT event_id, customer_id, amount, currency, transaction_type, location, fraud_status,
       time_bucket(INTERVAL 1 MILLISECOND, timestamp) AS timestamp, name, email
FROM ({{extract_window}}) ANTI JOIN warehouse_facts USING (event_id)
