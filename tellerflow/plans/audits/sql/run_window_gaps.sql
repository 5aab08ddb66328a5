WITH runs AS (FROM run_windows WHERE run_state = 'success' AND window_start < window_end),
steps AS (SELECT unnest([window_start, window_end]) AS moment, unnest([1, -1]) AS step FROM runs),
gaps AS (
    SELECT moment AS gap_start, lead(moment) OVER (ORDER BY moment) AS gap_end
    FROM steps
    GROUP BY moment
    QUALIFY sum(sum(step)) OVER (ORDER BY moment) = 0 AND gap_end IS NOT NULL
)
SELECT gap_start, gap_end, count(event_id) AS txn_count,
       count(*) FILTER (fraud_status = 'suspicious') AS suspicious_count
FROM gaps LEFT JOIN stored_txns ON gap_start <= timestamp AND timestamp < gap_end
GROUP BY ALL
