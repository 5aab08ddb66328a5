SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS interval_start, count(*) AS attempted,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome IN ('duplicate', 'already_stored')) AS duplicates,
       count(*) FILTER (outcome = 'rejected') AS rejected
FROM ({{checked_records}})
GROUP BY interval_start
