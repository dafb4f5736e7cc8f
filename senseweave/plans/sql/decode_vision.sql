-- uses: typed_messages
SELECT message_id, user_id, source, "timestamp", objects, scene_description, confidence, media_ref,
    event_time
FROM typed_messages
WHERE topic = 'video_stream'
