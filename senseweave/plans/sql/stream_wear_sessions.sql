-- uses: sensor_events
WITH gaps AS (
    SELECT *, sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) AS gap FROM sensor_events
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY user_id ORDER BY sec) AS number
    FROM gaps
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
    count(vision) AS vision_events, count(audio) AS audio_events, count(location) AS location_events
FROM numbered
GROUP BY user_id, number
