SELECT event_id, previous_status, if(drawn, 'suspicious', 'clean') AS fraud_status,
       if(drawn, 'Simulated: Random chance', NULL) AS fraud_detection_reason
FROM (SELECT event_id, fraud_status AS previous_status, {{is_drawn}} AS drawn FROM stored_txns)
