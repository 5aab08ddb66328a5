WITH feeds AS (FROM mobile_feed UNION ALL BY NAME FROM atm_feed UNION ALL BY NAME FROM card_feed),
sent AS (
    SELECT * REPLACE (if(isfinite(amount), amount, NULL) AS amount), 'any' AS source_platform, 'any' AS fraud_status
    FROM feeds
),
judged AS (
    SELECT *, coalesce(
        if(customer_id IS NULL, 'null:customer_id', NULL),
        if(event_id IS NULL, 'no_text:event_id', NULL),
        if(abs(amount) >= 1e15, 'bad_type', NULL),
        {{first_broken_rule}},
        if(customer_id IN (SELECT customer_id FROM bank_customers), NULL, 'unknown_customer')
    ) AS reason
    FROM sent
),
ended AS (
    SELECT *,
           coalesce(reason, if(row_number() OVER (PARTITION BY event_id, reason) = 1, 'loaded', 'duplicate')) AS outcome
    FROM judged
)
SELECT CASE WHEN customer_id IS NULL THEN 'publisher' WHEN event_id IS NULL THEN 'scorer'
            WHEN outcome = 'loaded' THEN 'warehouse' ELSE 'loader' END AS stage,
       outcome, count(*) AS row_count
FROM ended
GROUP BY ALL
