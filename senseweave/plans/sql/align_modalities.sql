-- uses: sensor_events
SELECT message_id, topic, user_id, vision, audio, location, event_time FROM sensor_events
