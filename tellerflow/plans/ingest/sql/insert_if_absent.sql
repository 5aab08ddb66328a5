WITH records AS ({{checked_records}}),
final AS (
    SELECT event_id, amount AS stored_amount FROM stored_txns
    UNION ALL
    SELECT event_id, amount FROM records WHERE outcome = 'inserted'
)
SELECT arrival_seq, event_id, outcome, stored_amount FROM records LEFT JOIN final USING (event_id)
