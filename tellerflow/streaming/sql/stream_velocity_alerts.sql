WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5])) AS window_start FROM stored_txns
)
SELECT customer_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS txn_count,
       count(*) FILTER (is_international) AS international_count
FROM windowed
GROUP BY ALL
HAVING txn_count >= 5
