SELECT *, false AS inserted FROM bank_customers
UNION ALL
SELECT customer_id, name, email, TIMESTAMP '2026-03-01 00:00:00', true
FROM customer_signups ANTI JOIN bank_customers USING (customer_id)
WHERE length(customer_id) <= 20
QUALIFY signup_seq = min(signup_seq) OVER (PARTITION BY customer_id)
