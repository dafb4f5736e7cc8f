-- uses: seen_objects
WITH RECURSIVE subsets AS (
    SELECT user_id, sec, zone_type, [object_name] AS objects FROM seen_objects
    UNION ALL
    SELECT user_id, sec, s.zone_type, list_append(objects, object_name)
    FROM subsets AS s JOIN seen_objects USING (user_id, sec)
    WHERE len(objects) < 4 AND object_name > objects[-1]
), zones AS (
    SELECT zone_type, count(DISTINCT (user_id, sec)) AS total FROM seen_objects GROUP BY zone_type
)
SELECT zone_type, objects, count(*) AS contexts, count(*) / total AS support
FROM subsets JOIN zones USING (zone_type)
WHERE len(objects) > 1
GROUP BY zone_type, objects, total
HAVING count(*) >= 3 AND count(*) * 200 >= total
