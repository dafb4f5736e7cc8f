-- Fuses a table fusion_input, which the statement that uses this one must list first.
SELECT printf('ctx_%012d', bucket) AS context_id, user_id,
    struct_pack(
        "timestamp" := any_value(vision."timestamp" ORDER BY sec, message_id),
        objects := coalesce(any_value(vision.objects ORDER BY sec, message_id), []),
        scene_description := any_value(vision.scene_description ORDER BY sec, message_id),
        confidence := any_value(vision.confidence ORDER BY sec, message_id),
        media_ref := any_value(vision.media_ref ORDER BY sec, message_id)
    ) AS vision,
    struct_pack(
        "timestamp" := any_value(audio."timestamp" ORDER BY sec, message_id),
        transcript := any_value(audio.transcript ORDER BY sec, message_id),
        keywords := coalesce(any_value(audio.keywords ORDER BY sec, message_id), []),
        confidence := any_value(audio.confidence ORDER BY sec, message_id),
        audio_ref := any_value(audio.audio_ref ORDER BY sec, message_id)
    ) AS audio,
    struct_pack(
        "timestamp" := any_value(location."timestamp" ORDER BY sec, message_id),
        latitude := any_value(location.latitude ORDER BY sec, message_id),
        longitude := any_value(location.longitude ORDER BY sec, message_id),
        place_label := any_value(location.place_label ORDER BY sec, message_id),
        zone_type := any_value(location.zone_type ORDER BY sec, message_id)
    ) AS location
FROM fusion_input
GROUP BY user_id, bucket
