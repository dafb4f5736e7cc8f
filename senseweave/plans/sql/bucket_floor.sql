-- uses: sensor_events
SELECT message_id, user_id, event_time, bucket AS bucket_second FROM sensor_events
