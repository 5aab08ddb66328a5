SELECT strftime(timezone('Asia/Bangkok', timestamp), '%Y%m')::INTEGER AS year_month, count(*) AS fact_rows,
       time_bucket(INTERVAL 1 MILLISECOND, min(timestamp)) AS first_timestamp,
       time_bucket(INTERVAL 1 MILLISECOND, max(timestamp)) AS last_timestamp,
       min(event_id) AS min_event_id, max(event_id) AS max_event_id
FROM stored_txns
GROUP BY year_month
