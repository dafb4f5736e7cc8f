-- Every input of the three producers, with its topic and its section of a context.
-- uses: vision_events, audio_events, location_events
SELECT 'video_stream' AS topic, file_id AS input_id, user_id, "timestamp", error,
    struct_pack("timestamp", objects, scene_description, confidence, media_ref) AS vision
FROM vision_events
UNION ALL BY NAME
SELECT 'audio_stream' AS topic, file_id AS input_id, user_id, "timestamp", error,
    struct_pack("timestamp", transcript, keywords, confidence, audio_ref) AS audio
FROM audio_events
UNION ALL BY NAME
SELECT 'location_stream' AS topic, fix_id AS input_id, user_id, "timestamp", error,
    struct_pack("timestamp", latitude, longitude, place_label, zone_type) AS location
FROM location_events
