-- uses: typed_messages
SELECT message_id, user_id, source, "timestamp", transcript, keywords, confidence, audio_ref,
    event_time
FROM typed_messages
WHERE topic = 'audio_stream'
