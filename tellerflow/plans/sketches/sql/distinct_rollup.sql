-- The exact counts that the daily sketches estimate.
WITH periods AS (
    SELECT *, unnest(['day', 'month', 'all']) AS grain,
           unnest([strftime(day, '%Y-%m-%d'), strftime(day, '%Y-%m'), 'all']) AS period_label
    FROM (SELECT *, timezone('UTC', timestamp)::DATE AS day FROM stored_txns)
)
SELECT grain, period_label, count(*) AS txn_count, count(DISTINCT nullif(customer_id, '')) AS customer_count,
       count(DISTINCT nullif(device_id, '')) AS device_count, count(DISTINCT nullif(location, '')) AS location_count
FROM periods
GROUP BY ALL
