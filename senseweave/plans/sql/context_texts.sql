-- Every text of every current context that rules search, by update id.
-- uses: current_contexts
SELECT update_id AS id, 'audio' AS modality, audio.transcript AS text FROM current_contexts
UNION ALL
SELECT update_id, 'vision', unnest(list_concat([vision.scene_description], vision.objects))
FROM current_contexts
