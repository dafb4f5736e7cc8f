-- uses: appointments
WITH busy AS (FROM appointments WHERE ends_at > starts_at)
SELECT user_id, a.ends_at AS free_from, min(b.starts_at) AS free_until,
    (epoch_us(free_until) - epoch_us(free_from)) // 60000000 AS free_minutes
FROM busy AS a JOIN busy AS b USING (user_id)
WHERE b.ends_at > a.ends_at
GROUP BY user_id, a.ends_at
HAVING free_minutes >= 30 AND free_from::DATE = free_until::DATE
