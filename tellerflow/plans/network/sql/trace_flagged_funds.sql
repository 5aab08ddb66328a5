WITH RECURSIVE moves AS ({{transfers}}),
trails(account, entered_at, is_direct) AS (
    SELECT to_account, timestamp, true FROM moves WHERE fraud_status = 'suspicious'
    UNION
    SELECT to_account, timestamp, false FROM trails JOIN moves ON from_account = account AND timestamp > entered_at
)
SELECT account, min(entered_at) AS reached_at, first(is_direct ORDER BY entered_at, is_direct DESC) AS is_direct
FROM trails
GROUP BY account
