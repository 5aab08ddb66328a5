WITH places AS (
    SELECT {{location_key}} AS location_key, count(*) AS txn_count, count(DISTINCT customer_id) AS customer_count,
           count(*) FILTER (fraud_status = 'suspicious') AS suspicious_count
    FROM stored_txns
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY suspicious_count DESC, location_key))::INTEGER AS place, *
FROM places
WHERE location_key <> '' AND suspicious_count > 0
QUALIFY place <= 100
