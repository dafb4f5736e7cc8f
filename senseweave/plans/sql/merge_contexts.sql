-- uses: current_contexts, fuse_contexts
WITH filled AS (
    SELECT context_id, user_id, s.update_id, (s.vision, s.audio, s.location) AS stored,
        struct_pack(
            "timestamp" := coalesce(s.vision."timestamp", n.vision."timestamp"),
            objects := coalesce(nullif(s.vision.objects, []), n.vision.objects),
            scene_description := coalesce(s.vision.scene_description, n.vision.scene_description),
            confidence := coalesce(s.vision.confidence, n.vision.confidence),
            media_ref := coalesce(s.vision.media_ref, n.vision.media_ref)
        ) AS vision,
        struct_pack(
            "timestamp" := coalesce(s.audio."timestamp", n.audio."timestamp"),
            transcript := coalesce(s.audio.transcript, n.audio.transcript),
            keywords := coalesce(nullif(s.audio.keywords, []), n.audio.keywords),
            confidence := coalesce(s.audio.confidence, n.audio.confidence),
            audio_ref := coalesce(s.audio.audio_ref, n.audio.audio_ref)
        ) AS audio,
        struct_pack(
            "timestamp" := coalesce(s.location."timestamp", n.location."timestamp"),
            latitude := coalesce(s.location.latitude, n.location.latitude),
            longitude := coalesce(s.location.longitude, n.location.longitude),
            place_label := coalesce(s.location.place_label, n.location.place_label),
            zone_type := coalesce(s.location.zone_type, n.location.zone_type)
        ) AS location
    FROM fuse_contexts AS n LEFT JOIN current_contexts AS s USING (context_id, user_id)
)
SELECT context_id, user_id, vision, audio, location,
    CASE
        WHEN update_id IS NULL THEN 'inserted'
        WHEN stored IS DISTINCT FROM (vision, audio, location) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM filled
UNION ALL
SELECT context_id, user_id, vision, audio, location, 'unchanged'
FROM current_contexts ANTI JOIN fuse_contexts USING (context_id, user_id)
