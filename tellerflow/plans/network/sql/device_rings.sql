WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, device_id FROM stored_txns WHERE source_platform = 'Mobile App' AND device_id <> ''
),
links AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM uses a JOIN uses b USING (device_id)),
reach(origin, customer_id) AS (
    SELECT src, src FROM links GROUP BY src HAVING src = min(dst)
    UNION
    SELECT origin, dst FROM reach JOIN links ON customer_id = src
)
SELECT *, count(*) OVER (PARTITION BY ring_id) AS ring_size
FROM (SELECT customer_id, min(origin) AS ring_id FROM reach GROUP BY ALL)
QUALIFY ring_size > 1
