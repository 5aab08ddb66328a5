SELECT timezone('UTC', timestamp)::DATE AS event_date, transaction_type, currency, count(*) AS txn_count,
       count(DISTINCT customer_id) AS customer_count, sum(amount) AS total_amount,
       count(*) FILTER (fraud_status = 'suspicious') AS suspicious_count,
       coalesce(sum(amount) FILTER (fraud_status = 'suspicious'), 0) AS suspicious_amount
FROM stored_txns
GROUP BY ALL
