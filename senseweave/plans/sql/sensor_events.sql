-- The messages with a valid event time, each with its own modality's section.
-- uses: typed_messages
SELECT *, sec // 15 * 15 AS bucket,
    CASE WHEN topic = 'video_stream'
        THEN struct_pack("timestamp", objects, scene_description, confidence, media_ref)
    END AS vision,
    CASE WHEN topic = 'audio_stream'
        THEN struct_pack("timestamp", transcript, keywords, confidence, audio_ref)
    END AS audio,
    CASE WHEN topic = 'location_stream'
        THEN struct_pack("timestamp", latitude, longitude, place_label, zone_type)
    END AS location
FROM typed_messages
WHERE event_time IS NOT NULL
