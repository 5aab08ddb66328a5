SELECT year(day)::INTEGER AS year, month(day)::VARCHAR AS month, isodow(day)::VARCHAR AS day_of_week, currency,
       count(*) AS txn_count, count(*) FILTER (fraud_status = 'suspicious') AS suspicious_count,
       sum(amount) AS total_amount
FROM (SELECT *, timezone('UTC', timestamp)::DATE AS day FROM stored_txns)
WHERE day >= DATE '2025-12-01' AND day < DATE '2026-02-01'
GROUP BY ALL
