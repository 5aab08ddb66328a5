WITH sides AS (
    SELECT true AS is_source, event_id, amount, currency, timestamp FROM stored_txns
    UNION ALL
    SELECT false, event_id, amount, currency, timestamp FROM warehouse_facts
)
SELECT timezone('UTC', timestamp)::DATE AS event_date, currency,
       count(*) FILTER (is_source) AS source_rows,
       coalesce(sum(amount) FILTER (is_source), 0) AS source_amount,
       count(*) FILTER (NOT is_source) AS warehouse_rows,
       count(DISTINCT event_id) FILTER (NOT is_source) AS warehouse_events,
       coalesce(sum(amount) FILTER (NOT is_source), 0) AS warehouse_amount,
       source_rows = warehouse_rows AND source_rows = warehouse_events AND source_amount = warehouse_amount AS balanced
FROM sides
GROUP BY event_date, currency
