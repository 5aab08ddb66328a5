WITH arrivals AS (
    SELECT *, coalesce(ingestion_timestamp, timestamp) AS load_time,
           time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE AS window_end
    FROM stored_txns ANTI JOIN warehouse_facts USING (event_id)
)
SELECT event_id, customer_id, amount, currency, transaction_type, location, fraud_status,
       time_bucket(INTERVAL 1 MILLISECOND, timestamp) AS timestamp,
       if(load_time < TIMESTAMPTZ '2025-12-08 00:00:00+00', 1, 2) AS run_number, load_time >= window_end AS is_late
FROM arrivals
