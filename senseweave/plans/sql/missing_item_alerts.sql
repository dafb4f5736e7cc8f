-- uses: timed_situations
WITH entries AS (
    SELECT situation_id, user_id, ended_at, intent.type AS purpose, state.location.value AS place,
        unnest(map_keys(objects)) AS item, unnest(map_values(objects), recursive := true)
    FROM timed_situations
    WHERE ended_at IS NOT NULL
)
SELECT a.situation_id, a.item, a.user_id, a.confidence, p.ended_at AS last_present_at,
    p.place AS last_location
FROM entries AS a
LEFT JOIN entries AS p
    ON p.user_id = a.user_id AND p.item = a.item AND p.ended_at < a.ended_at
    AND lower(p.present) = 'true'
WHERE a.purpose = 'leaving_home' AND lower(a.present) = 'false' AND a.confidence BETWEEN 0.5 AND 1
QUALIFY row_number() OVER (
    PARTITION BY a.situation_id, a.item ORDER BY p.ended_at DESC, p.situation_id DESC
) = 1
