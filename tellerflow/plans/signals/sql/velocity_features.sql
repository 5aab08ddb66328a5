SELECT event_id, customer_id,
       count(*) OVER (by_customer RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS count_1h,
       count(*) OVER (by_customer RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS count_24h,
       coalesce(sum(amount) OVER (by_currency RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING), 0) AS amount_24h,
       us - max(us) OVER (by_customer RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_us
FROM (SELECT *, epoch_us(timestamp) AS us FROM stored_txns)
WINDOW by_customer AS (PARTITION BY customer_id ORDER BY us),
       by_currency AS (PARTITION BY customer_id, currency ORDER BY us)
