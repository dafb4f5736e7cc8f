-- uses: sensor_events
WITH marked AS (
    SELECT *, max(sec) OVER (
        PARTITION BY topic ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - 30 AS watermark
    FROM sensor_events
)
SELECT message_id, topic, user_id, event_time, make_timestamp(watermark * 1000000) AS watermark_at,
    watermark - bucket - 15 AS missed_by_seconds
FROM marked
WHERE bucket + 15 <= watermark
