WITH judged AS (SELECT *, fraud_status = 'suspicious' AS flagged FROM stored_txns JOIN ({{verdicts}}) USING (event_id))
SELECT source_platform, count(*) FILTER (flagged AND is_fraud) AS true_positives,
       count(*) FILTER (flagged AND NOT is_fraud) AS false_positives,
       count(*) FILTER (NOT flagged AND is_fraud) AS false_negatives,
       count(*) FILTER (NOT flagged AND NOT is_fraud) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS flag_precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS flag_recall
FROM judged
GROUP BY source_platform
