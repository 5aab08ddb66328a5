WITH sums AS (
    SELECT strftime(timezone('UTC', timestamp), '%Y%m')::INTEGER AS year_month, currency, customer_id,
           count(*) AS suspicious_count, sum(amount) AS suspicious_amount
    FROM stored_txns
    WHERE fraud_status = 'suspicious'
    GROUP BY ALL
)
SELECT year_month, currency, (row_number() OVER ranking)::INTEGER AS place, customer_id, name, email,
       suspicious_count, suspicious_amount
FROM sums LEFT JOIN bank_customers USING (customer_id)
WINDOW ranking AS (PARTITION BY year_month, currency ORDER BY suspicious_amount DESC, customer_id)
QUALIFY place <= 10
