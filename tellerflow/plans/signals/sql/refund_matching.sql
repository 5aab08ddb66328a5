SELECT r.event_id, r.customer_id, r.amount, p.event_id AS purchase_event_id, p.amount AS purchase_amount,
       r.amount > p.amount AS exceeds_purchase
FROM stored_txns r LEFT JOIN (FROM stored_txns WHERE transaction_type = 'PURCHASE' AND to_account <> '') p
  ON p.customer_id = r.customer_id AND p.currency = r.currency AND p.to_account = r.from_account
 AND p.timestamp <= r.timestamp
WHERE r.transaction_type = 'REFUND'
QUALIFY row_number() OVER (PARTITION BY r.event_id ORDER BY p.timestamp DESC, p.event_id DESC) = 1
