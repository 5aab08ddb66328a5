SELECT event_id, customer_id, location, lag(event_id) OVER in_order AS previous_event_id,
       lag(location) OVER in_order AS previous_location,
       epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER in_order AS gap_us
FROM (SELECT *, {{location_key}} AS place FROM stored_txns)
WHERE place <> ''
WINDOW in_order AS (PARTITION BY customer_id ORDER BY timestamp, event_id)
QUALIFY gap_us <= 600000000 AND place <> lag(place) OVER in_order
