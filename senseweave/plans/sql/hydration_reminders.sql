-- uses: current_contexts
WITH RECURSIVE moments AS (
    SELECT user_id, context_id, sec, sec // 86400 AS day,
        coalesce(list_has_any([lower(o) FOR o IN vision.objects], ['water bottle', 'cup']), false)
            OR coalesce(list_contains([lower(k) FOR k IN audio.keywords], 'water'), false) AS drink
    FROM current_contexts
), restarts AS (
    SELECT user_id, day, min(sec) AS sec, false AS reminds FROM moments GROUP BY user_id, day
    UNION ALL
    SELECT user_id, day, min(m.sec), NOT arg_min(drink, m.sec)
    FROM restarts AS r JOIN moments AS m USING (user_id, day)
    WHERE m.sec > r.sec AND (drink OR m.sec >= r.sec + 3600)
    GROUP BY user_id, day
)
SELECT user_id, printf('ctx_%012d', r.sec) AS context_id,
    make_timestamp(r.sec * 1000000) AS reminded_at,
    make_timestamp(max(m.sec) FILTER (drink AND m.sec < r.sec) * 1000000) AS last_drink_at
FROM restarts AS r JOIN moments AS m USING (user_id, day)
WHERE reminds
GROUP BY user_id, r.sec
