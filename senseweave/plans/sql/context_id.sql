-- uses: sensor_events
SELECT message_id, user_id, printf('ctx_%012d', bucket) AS context_id FROM sensor_events
