-- uses: parsed_messages
WITH declared(topic, fields) AS (VALUES
    ('video_stream', ['objects', 'scene_description', 'confidence', 'media_ref']),
    ('audio_stream', ['transcript', 'keywords', 'confidence', 'audio_ref']),
    ('location_stream', ['latitude', 'longitude', 'place_label', 'zone_type'])
), sent AS (
    SELECT topic, arrived_at, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS kind
    FROM parsed_messages
)
SELECT topic, field,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    list_contains(['source', 'timestamp'] || fields, field) AS declared,
    count(*) AS messages, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM sent JOIN declared USING (topic)
GROUP BY ALL
