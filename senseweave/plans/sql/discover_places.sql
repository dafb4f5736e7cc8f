-- uses: distinct_fixes
WITH RECURSIVE gridded AS (
    SELECT *, floor(latitude * 5000) AS north, floor(longitude * 5000) AS east
    FROM distinct_fixes
    WHERE usable
), dense AS (
    SELECT user_id, north, east, min(fix_id) AS origin
    FROM gridded
    GROUP BY ALL
    HAVING count(*) >= 3
), reached AS (
    SELECT * FROM dense
    UNION
    SELECT user_id, d.north, d.east, r.origin
    FROM reached AS r JOIN dense AS d USING (user_id)
    WHERE abs(d.north - r.north) <= 1 AND abs(d.east - r.east) <= 1 AND r.origin < d.origin
), members AS (
    SELECT *, count(label) OVER (PARTITION BY place_id, label) AS votes
    FROM gridded
    JOIN (SELECT user_id, north, east, min(origin) AS place_id FROM reached GROUP BY ALL)
        USING (user_id, north, east)
)
SELECT place_id, user_id, count(DISTINCT (north, east)) AS cells, count(*) AS fixes,
    avg(latitude) AS latitude, avg(longitude) AS longitude,
    any_value(label ORDER BY votes DESC, label) AS place_label
FROM members
GROUP BY ALL
