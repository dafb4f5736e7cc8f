-- uses: sensor_events
SELECT user_id, make_timestamp(bucket * 1000000) AS bucket_start, count(*) AS events,
    any_value(vision."timestamp" ORDER BY sec, message_id) AS vision_timestamp,
    any_value(vision.objects ORDER BY sec, message_id) AS vision_objects,
    any_value(vision.scene_description ORDER BY sec, message_id) AS vision_scene_description,
    any_value(vision.confidence ORDER BY sec, message_id) AS vision_confidence,
    any_value(vision.media_ref ORDER BY sec, message_id) AS vision_media_ref,
    any_value(audio."timestamp" ORDER BY sec, message_id) AS audio_timestamp,
    any_value(audio.transcript ORDER BY sec, message_id) AS audio_transcript,
    any_value(audio.keywords ORDER BY sec, message_id) AS audio_keywords,
    any_value(audio.confidence ORDER BY sec, message_id) AS audio_confidence,
    any_value(audio.audio_ref ORDER BY sec, message_id) AS audio_audio_ref,
    any_value(location."timestamp" ORDER BY sec, message_id) AS location_timestamp,
    any_value(location.latitude ORDER BY sec, message_id) AS location_latitude,
    any_value(location.longitude ORDER BY sec, message_id) AS location_longitude,
    any_value(location.place_label ORDER BY sec, message_id) AS location_place_label,
    any_value(location.zone_type ORDER BY sec, message_id) AS location_zone_type
FROM sensor_events
GROUP BY user_id, bucket
