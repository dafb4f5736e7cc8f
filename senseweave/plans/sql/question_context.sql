-- uses: context_cues
SELECT q.user_id, q.context_id, q.audio.transcript AS question,
    any_value(c.vision.scene_description ORDER BY c.sec DESC) AS scene_description,
    any_value(c.location.place_label ORDER BY c.sec DESC) AS place_label,
    list_sort(list_distinct(
        [lower(item) FOR item IN flatten(list(c.vision.objects)) IF item != '']
    )) AS recent_objects
FROM current_contexts AS q
SEMI JOIN (FROM context_cues WHERE modality = 'audio' AND cue = 'question')
    USING (user_id, context_id)
JOIN current_contexts AS c ON c.user_id = q.user_id AND c.sec BETWEEN q.sec - 120 AND q.sec
GROUP BY q.user_id, q.context_id, question
