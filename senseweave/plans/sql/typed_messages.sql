-- Each sensor message with every event field, null where it is missing or wrongly typed.
-- uses: parsed_messages
SELECT message_id, topic, user_id, arrived_at, payload, event_time,
    epoch(event_time)::BIGINT AS sec,
    doc->>'source' AS source,
    doc->>'timestamp' AS "timestamp",
    CASE WHEN json_type(doc->'objects') = 'ARRAY' THEN doc->>'$.objects[*]' END AS objects,
    doc->>'scene_description' AS scene_description,
    doc->>'media_ref' AS media_ref,
    doc->>'transcript' AS transcript,
    CASE WHEN json_type(doc->'keywords') = 'ARRAY' THEN doc->>'$.keywords[*]' END AS keywords,
    doc->>'audio_ref' AS audio_ref,
    try_cast((doc->'confidence')::VARCHAR AS DOUBLE) AS confidence,
    try_cast((doc->'latitude')::VARCHAR AS DOUBLE) AS latitude,
    try_cast((doc->'longitude')::VARCHAR AS DOUBLE) AS longitude,
    doc->>'place_label' AS place_label,
    doc->>'zone_type' AS zone_type
FROM parsed_messages
WHERE topic IN ('video_stream', 'audio_stream', 'location_stream')
