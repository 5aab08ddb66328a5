WITH latest AS (
    FROM customer_signups
    WHERE length(customer_id) <= 20
    QUALIFY signup_seq = max(signup_seq) OVER (PARTITION BY customer_id)
)
SELECT customer_id, s.name, s.email,
       CASE WHEN c.customer_id IS NULL THEN 'inserted'
            WHEN s.name IS DISTINCT FROM c.name OR s.email IS DISTINCT FROM c.email THEN 'updated'
            ELSE 'unchanged' END AS action
FROM latest s LEFT JOIN bank_customers c USING (customer_id)
UNION ALL
SELECT customer_id, name, email, 'unchanged' FROM bank_customers ANTI JOIN latest USING (customer_id)
