-- Each event once, without the id of the copy that happened to be kept.
-- uses: sensor_events
SELECT DISTINCT topic, user_id, payload, event_time FROM sensor_events
