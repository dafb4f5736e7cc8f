-- uses: seen_objects
WITH moments AS (
    SELECT user_id, sec // 300 * 300 AS start, list(DISTINCT object_name) AS objects
    FROM seen_objects
    GROUP BY ALL
    HAVING count(DISTINCT object_name) >= 3
)
SELECT a.user_id, make_timestamp(a.start * 1000000) AS earlier_start,
    make_timestamp(b.start * 1000000) AS later_start,
    len(list_intersect(a.objects, b.objects)) / list_unique(a.objects || b.objects) AS similarity
FROM moments AS a JOIN moments AS b ON a.user_id = b.user_id AND b.start - a.start >= 3600
WHERE similarity >= 0.4
