-- uses: parsed_messages
SELECT message_id, topic, user_id, payload,
    CASE
        WHEN topic NOT IN ('video_stream', 'audio_stream', 'location_stream') THEN 'unknown_topic'
        WHEN doc IS NULL THEN 'not_json'
        WHEN (doc->>'timestamp') IS NULL THEN 'no_timestamp'
        WHEN event_time IS NULL THEN 'bad_timestamp'
    END AS reason
FROM parsed_messages
WHERE reason IS NOT NULL
