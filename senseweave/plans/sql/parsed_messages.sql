-- Each message with its JSON object, if it has one, and its event time, if that is valid.
WITH documents AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
        END AS doc
    FROM topic_messages
), parsed AS (
    SELECT *, try_strptime(doc->>'timestamp', '%Y-%m-%dT%H:%M:%S') AS stated FROM documents
)
SELECT message_id, topic, user_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload, doc,
    CASE WHEN year(stated) >= 1970 AND strftime(stated, '%Y-%m-%dT%H:%M:%S') = (doc->>'timestamp')
        THEN stated
    END AS event_time
FROM parsed
