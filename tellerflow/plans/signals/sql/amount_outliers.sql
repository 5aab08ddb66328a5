SELECT event_id, customer_id, currency, amount, count(*) OVER past AS history_count,
       avg(amount) OVER past AS history_mean
FROM stored_txns
WHERE amount > 0
WINDOW past AS (
    PARTITION BY customer_id, currency ORDER BY epoch_us(timestamp) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY history_count >= 10 AND amount * history_count > 5 * sum(amount) OVER past
