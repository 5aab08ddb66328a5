WITH visits AS (SELECT DISTINCT customer_id, timezone('UTC', timestamp)::DATE AS day FROM stored_txns),
dates AS (SELECT unnest(range(min(day), max(day) + 1, INTERVAL 1 DAY))::DATE AS event_date FROM visits),
debuts AS (SELECT customer_id, min(day) AS debut FROM visits GROUP BY ALL)
SELECT event_date, count(DISTINCT customer_id) FILTER (day = event_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (day > event_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_28d,
       count(DISTINCT customer_id) FILTER (debut = event_date) AS new_customers
FROM dates LEFT JOIN (visits JOIN debuts USING (customer_id)) ON day BETWEEN event_date - 27 AND event_date
GROUP BY ALL
