-- The features by which customers are segmented.
SELECT customer_id, ln(count(*)) AS log_count, avg(ln(1 + abs(amount))) AS mean_log_amount,
       count(*) FILTER (is_international) / count(*) AS international_share,
       count(*) FILTER (source_platform = 'Mobile App') / count(*) AS mobile_share
FROM stored_txns
GROUP BY customer_id
