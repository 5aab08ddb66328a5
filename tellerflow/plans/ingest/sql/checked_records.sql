-- Each buffered record with its stored amount, its checks, and what a load on top of stored_txns does with it.
WITH checked AS (
    SELECT * REPLACE (try_cast(amount::VARCHAR AS DECIMAL(19, 4)) AS amount),
           ({{first_broken_rule}}) IS NULL AND abs(amount) < 1e15 AS is_sound,
           is_sound AND customer_id IN (SELECT customer_id FROM bank_customers) AS is_valid
    FROM pending_txns
)
SELECT *, CASE WHEN NOT is_valid THEN 'rejected'
               WHEN event_id IN (SELECT event_id FROM stored_txns) THEN 'already_stored'
               WHEN arrival_seq > min(arrival_seq) OVER (PARTITION BY event_id, is_valid) THEN 'duplicate'
               ELSE 'inserted' END AS outcome
FROM checked
