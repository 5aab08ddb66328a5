SELECT event_id, customer_id, amount, currency, transaction_type, location, fraud_status, timestamp FROM stored_txns
