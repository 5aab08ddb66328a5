SELECT DISTINCT customer_id, name, email FROM stored_txns LEFT JOIN bank_customers USING (customer_id)
