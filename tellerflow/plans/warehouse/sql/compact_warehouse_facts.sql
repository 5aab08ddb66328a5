SELECT *, count(*) OVER (PARTITION BY event_id) > 1 AS conflicting
FROM (SELECT *, count(*) AS copies FROM warehouse_facts GROUP BY ALL)
