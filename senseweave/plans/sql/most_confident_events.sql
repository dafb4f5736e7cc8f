-- Each modality's best event per user and minute.
-- uses: sensor_events
WITH rated AS (
    SELECT *,
        CASE WHEN topic != 'location_stream' AND confidence BETWEEN 0 AND 1 THEN confidence ELSE -1
        END AS merit
    FROM sensor_events
)
SELECT printf('ctx_%012d', sec // 60 * 60) AS context_id, user_id,
    any_value(vision ORDER BY merit DESC, sec DESC, message_id DESC) AS vision,
    any_value(audio ORDER BY merit DESC, sec DESC, message_id DESC) AS audio,
    any_value(location ORDER BY sec DESC, message_id DESC) AS location
FROM rated
GROUP BY ALL
