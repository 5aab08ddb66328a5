WITH windowed AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start FROM stored_txns),
debuts AS (
    SELECT window_start,
           if(window_start = min(window_start) OVER (PARTITION BY customer_id), customer_id, NULL) AS customer,
           if(window_start = min(window_start) OVER (PARTITION BY transaction_type), transaction_type, NULL) AS kind,
           if(window_start = min(window_start) OVER (PARTITION BY location), location, NULL) AS place,
           if(window_start = min(window_start) OVER (PARTITION BY fraud_status), fraud_status, NULL) AS status
    FROM windowed
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS fact_rows,
       count(DISTINCT customer) AS new_customers, count(DISTINCT kind) AS new_types,
       count(DISTINCT place) AS new_locations, count(DISTINCT status) AS new_statuses
FROM debuts
GROUP BY window_start
