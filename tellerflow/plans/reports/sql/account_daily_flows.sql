WITH entries AS (
    SELECT to_account AS account, currency, timestamp, amount AS credit, 0 AS debit FROM stored_txns
    UNION ALL
    SELECT from_account, currency, timestamp, 0, amount FROM stored_txns
),
days AS (
    SELECT account, currency, timezone('UTC', timestamp)::DATE AS event_date,
           sum(credit) AS inflow, sum(debit) AS outflow
    FROM entries
    WHERE account <> ''
    GROUP BY ALL
)
SELECT *, sum(inflow - outflow) OVER (PARTITION BY account, currency ORDER BY event_date) AS running_net FROM days
