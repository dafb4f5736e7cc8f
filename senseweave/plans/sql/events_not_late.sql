-- The events whose bucket was still open after the days before their arrival.
-- uses: sensor_events
WITH clocks AS (
    SELECT day, topic, max(sec) AS newest
    FROM (SELECT DISTINCT arrived_at::DATE AS day FROM sensor_events)
    JOIN sensor_events ON arrived_at < day
    GROUP BY ALL
), watermarks AS (
    SELECT day, min(newest) - 30 AS watermark FROM clocks GROUP BY day HAVING count(*) = 3
)
FROM sensor_events ANTI JOIN watermarks ON day = arrived_at::DATE AND bucket + 15 <= watermark
