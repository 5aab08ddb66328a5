SELECT event_id, lag(event_id) OVER alike AS previous_event_id, customer_id, amount, currency,
       epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER alike AS gap_us
FROM stored_txns
WINDOW alike AS (
    PARTITION BY customer_id, from_account, to_account, transaction_type, amount, currency ORDER BY timestamp, event_id
)
QUALIFY gap_us <= 60000000
