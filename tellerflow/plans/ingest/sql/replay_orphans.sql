WITH records AS ({{checked_records}}),
loaded AS (SELECT event_id FROM stored_txns UNION SELECT event_id FROM records WHERE is_valid),
orphans AS (
    SELECT *, customer_id IN (SELECT customer_id FROM customer_signups WHERE length(customer_id) <= 20) AS is_released
    FROM records
    WHERE is_sound AND NOT is_valid
)
SELECT arrival_seq, event_id, customer_id,
       CASE WHEN NOT is_released THEN 'waiting'
            WHEN event_id IN (FROM loaded) THEN 'duplicate'
            WHEN arrival_seq > min(arrival_seq) OVER (PARTITION BY event_id, is_released) THEN 'duplicate'
            ELSE 'inserted' END AS outcome
FROM orphans
