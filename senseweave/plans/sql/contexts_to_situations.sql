-- uses: current_contexts
WITH windows AS (
    SELECT user_id, (sec // 300 + 1) * 300 * 1000000 AS end_micros,
        any_value(location.place_label ORDER BY sec DESC) AS place,
        any_value(vision.scene_description ORDER BY sec DESC) AS video_summary,
        any_value(audio.transcript ORDER BY sec DESC) AS audio_summary,
        [lower(item) FOR item IN flatten(list(vision.objects))] AS seen,
        count(vision."timestamp") > 0 AS looked
    FROM current_contexts
    GROUP BY user_id, end_micros
)
SELECT w.user_id,
    strftime(make_timestamp(end_micros) - INTERVAL 5 MINUTE, '%Y-%m-%dT%H:%M:%S')
        AS timestamp_start,
    strftime(make_timestamp(end_micros), '%Y-%m-%dT%H:%M:%S') AS timestamp_end,
    place AS location,
    CASE WHEN list_contains(seen, 'keys') THEN 'true' WHEN looked THEN 'false' END AS keys_present,
    CASE WHEN list_contains(seen, 'bag') THEN 'true' WHEN looked THEN 'false' END AS bag_present,
    calendar_event, ((epoch_us(starts_at) - end_micros) // 60000000)::INT AS time_to_event_min,
    urgency, video_summary, audio_summary
FROM windows AS w
LEFT JOIN calendar_entries AS e
    ON e.user_id = w.user_id AND epoch_us(starts_at) - end_micros BETWEEN 0 AND 7200000000
QUALIFY row_number() OVER (PARTITION BY w.user_id, end_micros ORDER BY starts_at, entry_id) = 1
