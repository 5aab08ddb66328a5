WITH cells AS (
    SELECT source_platform, isodow(timezone('Asia/Bangkok', timestamp))::VARCHAR AS day_of_week,
           hour(timezone('Asia/Bangkok', timestamp))::SMALLINT AS hour_of_day, count(*) AS txn_count,
           count(*) FILTER (fraud_status = 'suspicious') AS suspicious_count
    FROM stored_txns
    GROUP BY ALL
)
SELECT *, txn_count / sum(txn_count) OVER (PARTITION BY source_platform) AS platform_share FROM cells
