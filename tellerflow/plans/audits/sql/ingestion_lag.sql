WITH days AS (
    SELECT timezone('UTC', timestamp)::DATE AS event_date, source_platform, count(*) AS txn_count,
           list_sort(list(epoch_us(ingestion_timestamp) - epoch_us(timestamp))) AS lags,
           count(*) FILTER (ingestion_timestamp >= time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE)
               AS late_count
    FROM stored_txns
    WHERE ingestion_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT event_date, source_platform, txn_count, lags[(50 * txn_count + 99) // 100] AS p50_lag_us,
       lags[(95 * txn_count + 99) // 100] AS p95_lag_us, lags[(99 * txn_count + 99) // 100] AS p99_lag_us,
       lags[txn_count] AS max_lag_us, late_count
FROM days
