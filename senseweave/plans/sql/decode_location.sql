-- uses: typed_messages
SELECT message_id, user_id, source, "timestamp", latitude, longitude, place_label, zone_type,
    event_time
FROM typed_messages
WHERE topic = 'location_stream'
