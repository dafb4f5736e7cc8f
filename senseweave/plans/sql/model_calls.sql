-- Each call of either log once, with its body as JSON if that is one strict object.
WITH calls AS (
    SELECT task, reply_id, file_id AS subject_id, requested_at, latency_ms, http_status, body
    FROM media_replies
    UNION
    SELECT 'decide', reply_id, situation_id, requested_at, latency_ms, http_status, body
    FROM decision_replies
), lenient AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS parsed,
        regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton
    FROM calls
)
SELECT * EXCLUDE (parsed, skeleton)
    REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at),
    CASE WHEN json_type(parsed) = 'OBJECT'
        AND len(json_keys(parsed)) = list_unique(json_keys(parsed))
        AND NOT regexp_matches(skeleton, '(?i)nan|inf|,\s*[\]}]')
        THEN parsed
    END AS doc
FROM lenient
