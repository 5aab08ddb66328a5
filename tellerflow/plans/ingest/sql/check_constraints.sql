WITH cells AS (
    FROM (SELECT arrival_seq, COLUMNS(* EXCLUDE arrival_seq)::VARCHAR FROM pending_txns)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE arrival_seq)))
)
SELECT arrival_seq, column_name, 'null' AS rule
FROM cells
WHERE value IS NULL AND column_name IN ('event_id', 'timestamp', 'customer_id', 'amount', 'currency', 'fraud_status')
UNION ALL
SELECT arrival_seq, column_name, 'too_long'
FROM cells
WHERE length(value) > CASE
    WHEN column_name IN ('event_id', 'customer_id', 'from_account', 'to_account', 'device_id') THEN 255
    WHEN column_name IN ('transaction_type', 'authentication_method', 'source_platform') THEN 50
    WHEN column_name = 'ip_address' THEN 45
    WHEN column_name = 'fraud_status' THEN 20
    WHEN column_name = 'currency' THEN 3 END
UNION ALL
SELECT arrival_seq, 'amount', 'out_of_range' FROM pending_txns WHERE isnan(amount) OR abs(amount) >= 1e15
UNION ALL
SELECT arrival_seq, 'customer_id', 'unknown_customer'
FROM pending_txns ANTI JOIN bank_customers USING (customer_id)
WHERE customer_id IS NOT NULL
