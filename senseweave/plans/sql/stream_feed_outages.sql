-- uses: sensor_events
WITH buckets AS (
    SELECT user_id, bucket, list(topic) AS present,
        unnest(['video_stream', 'audio_stream', 'location_stream']) AS feed
    FROM sensor_events
    GROUP BY user_id, bucket
), lacking AS (
    SELECT *, bucket - 15 * row_number() OVER (PARTITION BY user_id, feed ORDER BY bucket) AS run
    FROM buckets
    WHERE NOT list_contains(present, feed)
)
SELECT user_id, feed AS topic, make_timestamp(min(bucket) * 1000000) AS started_at,
    make_timestamp((max(bucket) + 15) * 1000000) AS ended_at, count(*) AS buckets
FROM lacking
GROUP BY user_id, feed, run
HAVING count(*) >= 4
