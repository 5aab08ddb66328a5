SELECT grouping(source_platform, transaction_type, authentication_method, is_international)::INTEGER AS rolled_up,
       source_platform, transaction_type, authentication_method, is_international, count(*) AS txn_count,
       count(*) FILTER (fraud_status = 'suspicious') AS suspicious_count,
       suspicious_count / txn_count AS suspicious_rate
FROM stored_txns
GROUP BY CUBE (source_platform, transaction_type, authentication_method, is_international)
HAVING txn_count > 0
