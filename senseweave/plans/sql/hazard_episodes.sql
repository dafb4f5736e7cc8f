-- uses: context_hazards
WITH gaps AS (
    SELECT *, sec - lag(sec) OVER (PARTITION BY user_id, hazard ORDER BY sec) AS gap
    FROM context_hazards
), numbered AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY user_id, hazard ORDER BY sec) AS number
    FROM gaps
)
SELECT user_id, hazard, make_timestamp(min(sec) * 1000000) AS started_at,
    make_timestamp((max(sec) + 15) * 1000000) AS ended_at, count(DISTINCT sec) AS contexts,
    arg_max(urgency, severity) AS peak_urgency,
    bool_or(escalate) OR (hazard = 'distress' AND count(DISTINCT sec) >= 2) AS escalate
FROM numbered
GROUP BY user_id, hazard, number
