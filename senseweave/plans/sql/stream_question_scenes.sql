-- uses: event_texts as texts, matched_cues
SELECT q.message_id, q.user_id, q.event_time AS asked_at, q.transcript AS question,
    v.message_id AS scene_message_id, v.scene_description
FROM sensor_events AS q
JOIN sensor_events AS v ON v.user_id = q.user_id AND v.sec BETWEEN q.sec - 30 AND q.sec
WHERE q.message_id IN (SELECT id FROM matched_cues WHERE modality = 'audio' AND cue = 'question')
    AND v.vision.scene_description IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY q.message_id ORDER BY v.sec DESC, v.message_id DESC) = 1
