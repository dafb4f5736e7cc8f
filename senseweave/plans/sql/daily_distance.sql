-- uses: fixes_in_space
WITH steps AS (
    SELECT user_id, captured_at::DATE AS fix_date,
        (epoch_us(captured_at) - epoch_us(lag(captured_at) OVER track)) / 1000000 AS duration,
        2 * 6371000 * asin(least(1, list_distance(point, lag(point) OVER track) / 2)) AS length
    FROM fixes_in_space
    WINDOW track AS (PARTITION BY user_id, captured_at::DATE ORDER BY turn)
), legs AS (
    SELECT *, CASE WHEN duration > 0 AND duration <= 1800 THEN length / duration END AS speed
    FROM steps
)
SELECT user_id, fix_date, count(*) AS fixes, count(*) FILTER (speed > 60) AS jumps,
    coalesce(sum(length) FILTER (speed <= 60), 0) AS metres
FROM legs
GROUP BY ALL
