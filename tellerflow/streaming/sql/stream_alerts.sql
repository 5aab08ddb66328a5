SELECT msg_partition, msg_offset, event_id, amount, customer_id, name, email
FROM ({{checked_messages}}) LEFT JOIN bank_customers USING (customer_id)
WHERE fraud_status = 'suspicious'
