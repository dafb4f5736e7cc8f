-- uses: event_texts as texts, matched_cues
WITH windowed AS (
    SELECT DISTINCT message_id, user_id, modality, cue, unnest([sec // 300, sec // 300 - 1]) AS step
    FROM matched_cues JOIN sensor_events ON id = message_id
)
SELECT user_id, make_timestamp(step * 300 * 1000000) AS window_start, cue,
    count(*) FILTER (modality = 'vision') AS vision_events,
    count(*) FILTER (modality = 'audio') AS audio_events
FROM windowed
GROUP BY ALL
