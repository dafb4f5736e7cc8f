-- Gives the rows of a table chosen_sections structs and lists that are never null.
SELECT * REPLACE (
    struct_pack(
        "timestamp" := vision."timestamp",
        objects := coalesce(vision.objects, []),
        scene_description := vision.scene_description,
        confidence := vision.confidence,
        media_ref := vision.media_ref
    ) AS vision,
    struct_pack(
        "timestamp" := audio."timestamp",
        transcript := audio.transcript,
        keywords := coalesce(audio.keywords, []),
        confidence := audio.confidence,
        audio_ref := audio.audio_ref
    ) AS audio,
    struct_pack(
        "timestamp" := location."timestamp",
        latitude := location.latitude,
        longitude := location.longitude,
        place_label := location.place_label,
        zone_type := location.zone_type
    ) AS location
)
FROM chosen_sections
