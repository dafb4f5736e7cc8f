-- uses: distinct_fixes
WITH steps AS (
    SELECT *, coalesce(
        label != lag(label) OVER track
            OR captured_at > lag(captured_at) OVER track + INTERVAL 30 MINUTE,
        true
    ) AS opens
    FROM distinct_fixes
    WHERE captured_at IS NOT NULL AND label IS NOT NULL
    WINDOW track AS (PARTITION BY user_id ORDER BY captured_at, fix_id)
), numbered AS (
    SELECT *,
        count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY captured_at, fix_id) AS visit
    FROM steps
)
SELECT first(fix_id ORDER BY captured_at, fix_id) AS first_fix_id, user_id, label AS place_label,
    any_value(zone_type ORDER BY captured_at, fix_id) AS zone_type,
    min(captured_at) AS arrived_at, max(captured_at) AS left_at, count(*) AS fixes
FROM numbered
GROUP BY user_id, visit, label
