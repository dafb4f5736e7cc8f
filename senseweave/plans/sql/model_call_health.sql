-- uses: unusable_replies
SELECT task, requested_at::DATE AS call_date, count(*) AS calls, count(*) - count(body) AS failed,
    count(*) FILTER (http_status = 429) AS throttled, count(unusable) AS unusable,
    list(latency_ms ORDER BY latency_ms)[(50 * count(latency_ms) + 99) // 100] AS p50_ms,
    list(latency_ms ORDER BY latency_ms)[(95 * count(latency_ms) + 99) // 100] AS p95_ms
FROM model_calls LEFT JOIN unusable_replies USING (task, reply_id)
GROUP BY task, call_date
