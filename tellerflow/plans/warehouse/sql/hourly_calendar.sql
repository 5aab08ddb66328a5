WITH hours AS (
    SELECT unnest(range(least(min(timezone('UTC', timestamp)::DATE), DATE '2025-01-01'),
                        greatest(max(timezone('UTC', timestamp)::DATE), DATE '2025-12-31') + 1,
                        INTERVAL 1 HOUR)) AS start
    FROM stored_txns
)
SELECT start::DATE AS full_date, isodow(start)::VARCHAR AS day_of_week, hour(start)::SMALLINT AS hour_of_day,
       month(start)::VARCHAR AS month, year(start)::INTEGER AS year
FROM hours
