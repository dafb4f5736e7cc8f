-- Every text of every event that rules search, by message id.
-- uses: sensor_events
SELECT message_id AS id, 'audio' AS modality, audio.transcript AS text FROM sensor_events
UNION ALL
SELECT message_id, 'vision', unnest(list_concat([vision.scene_description], vision.objects))
FROM sensor_events
