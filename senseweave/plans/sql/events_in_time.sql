-- The events that came before their bucket closed, in buckets that did close.
-- uses: sensor_events
WITH batched AS (
    SELECT *, floor(epoch(arrived_at) / 43200) AS batch FROM sensor_events
), clocks AS (
    SELECT batches.batch, topic, max(sec) AS newest
    FROM (SELECT DISTINCT batch FROM batched) AS batches
    JOIN batched ON batched.batch <= batches.batch
    GROUP BY ALL
), watermarks AS (
    SELECT batch, min(newest) - 30 AS watermark FROM clocks GROUP BY batch HAVING count(*) = 3
)
SELECT *
FROM batched
WHERE batch <= (SELECT min(batch) FROM watermarks WHERE bucket + 15 <= watermark)
