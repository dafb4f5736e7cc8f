-- uses: distinct_fixes
WITH steps AS (
    SELECT user_id, lag(label) OVER track AS origin, label AS destination,
        (epoch_us(captured_at) - epoch_us(lag(captured_at) OVER track)) / 1000000 AS duration
    FROM distinct_fixes
    WHERE captured_at IS NOT NULL AND label IS NOT NULL AND zone_type != 'transit'
    WINDOW track AS (PARTITION BY user_id ORDER BY captured_at, fix_id)
)
SELECT user_id, origin, destination, count(*) AS trips, median(duration) AS median_seconds,
    max(duration) AS max_seconds
FROM steps
WHERE origin != destination AND duration > 0 AND duration <= 7200
GROUP BY ALL
