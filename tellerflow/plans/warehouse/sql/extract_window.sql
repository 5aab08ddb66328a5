SELECT t.*, c.name, c.email
FROM stored_txns t LEFT JOIN bank_customers c USING (customer_id)
WHERE timestamp >= TIMESTAMPTZ '2025-11-10 00:00:00+00' AND timestamp < TIMESTAMPTZ '2025-12-08 00:00:00+00'
