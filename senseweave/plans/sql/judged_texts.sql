-- The texts of the files that have both a verdict and a usable transcript or description.
-- uses: audio_safety_alerts, vision_safety_alerts, produce_vision_events
SELECT file_id AS id, 'audio' AS modality, urgency, transcript AS text
FROM audio_safety_alerts
WHERE error IS NULL
UNION ALL
SELECT file_id, 'vision', urgency, unnest([scene_description] || objects)
FROM vision_safety_alerts JOIN produce_vision_events USING (file_id)
WHERE error IS NULL
