-- uses: sensor_events
WITH contents AS (
    SELECT *, coalesce(to_json(vision), to_json(audio), to_json(location))->>'$.*' AS content
    FROM sensor_events
)
SELECT user_id, topic, make_timestamp(bucket * 1000000) AS bucket_start, count(*) AS messages,
    count(DISTINCT content) AS contents,
    NOT list_contains(list(to_json(content)), to_json([
        any_value(content[1] ORDER BY sec, message_id),
        any_value(content[2] ORDER BY sec, message_id),
        any_value(content[3] ORDER BY sec, message_id),
        any_value(content[4] ORDER BY sec, message_id),
        any_value(content[5] ORDER BY sec, message_id)
    ])) AS mixed
FROM contents
GROUP BY user_id, topic, bucket
HAVING count(DISTINCT content) > 1
