WITH paid AS (FROM ({{transfers}}) WHERE amount > 0)
SELECT o.event_id AS out_event_id, i.event_id AS in_event_id, o.from_account AS account, o.currency,
       i.amount AS in_amount, o.amount AS out_amount, epoch_us(o.timestamp) - epoch_us(i.timestamp) AS gap_us
FROM paid o JOIN paid i ON i.to_account = o.from_account AND i.currency = o.currency AND i.timestamp < o.timestamp
QUALIFY row_number() OVER (PARTITION BY o.event_id ORDER BY i.timestamp DESC, i.event_id DESC) = 1
    AND gap_us <= 3600000000 AND out_amount BETWEEN 0.9 * in_amount AND in_amount
