-- uses: seen_objects
WITH last_seen AS (
    SELECT user_id, object_name, count(*) AS sightings, max(sec) AS sec,
        first(media_ref ORDER BY sec DESC) AS media_ref
    FROM seen_objects
    GROUP BY ALL
)
SELECT o.user_id, object_name, sightings, make_timestamp(o.sec * 1000000) AS last_seen_at,
    media_ref, any_value(c.location.place_label ORDER BY c.sec DESC) AS place_label
FROM last_seen AS o
JOIN current_contexts AS c ON c.user_id = o.user_id AND c.sec BETWEEN o.sec - 300 AND o.sec
GROUP BY ALL
