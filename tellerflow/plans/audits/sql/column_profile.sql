WITH cells AS (
    SELECT *, column_name NOT IN ('timestamp', 'amount', 'is_international', 'ingestion_timestamp') AS is_text
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_txns) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count, if(is_text, count(*) FILTER (value = ''), NULL) AS empty_count,
       if(is_text, max(length(value)), NULL)::INTEGER AS max_length
FROM cells
GROUP BY column_name, is_text
