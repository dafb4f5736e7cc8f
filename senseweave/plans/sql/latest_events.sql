-- Each modality's latest event per user.
-- uses: sensor_events
SELECT user_id, max(event_time) AS last_event_at,
    any_value(vision ORDER BY sec DESC, message_id DESC) AS vision,
    any_value(audio ORDER BY sec DESC, message_id DESC) AS audio,
    any_value(location ORDER BY sec DESC, message_id DESC) AS location
FROM sensor_events
GROUP BY user_id
