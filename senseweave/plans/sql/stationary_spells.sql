-- uses: fixes_in_space
WITH RECURSIVE walk AS (
    SELECT user_id, turn, captured_at, struct_pack(fix_id, latitude, longitude, point) AS anchor
    FROM fixes_in_space
    WHERE turn = 1
    UNION ALL
    SELECT f.user_id, f.turn, f.captured_at,
        CASE WHEN f.captured_at <= w.captured_at + INTERVAL 30 MINUTE
            AND 2 * 6371000 * asin(least(1, list_distance(point, anchor.point) / 2)) <= 100
            THEN anchor ELSE struct_pack(fix_id, latitude, longitude, point)
        END
    FROM walk AS w JOIN fixes_in_space AS f ON f.user_id = w.user_id AND f.turn = w.turn + 1
)
SELECT anchor.fix_id AS anchor_fix_id, user_id, min(captured_at) AS started_at,
    max(captured_at) AS ended_at, anchor.latitude, anchor.longitude, count(*) AS fixes
FROM walk
GROUP BY ALL
HAVING max(captured_at) >= min(captured_at) + INTERVAL 60 MINUTE
