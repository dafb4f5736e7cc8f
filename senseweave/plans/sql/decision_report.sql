-- uses: decide_situations, timed_situations
WITH valid AS (
    SELECT *, strftime(ended_at, '%Y-%m-%d') AS day
    FROM decide_situations JOIN timed_situations USING (situation_id, user_id)
    WHERE error IS NULL AND ended_at IS NOT NULL
)
SELECT coalesce(day, 'ALL') AS report_day, coalesce(action_type, 'ALL') AS action_type,
    count(*) AS decisions, count(*) FILTER (should_act) AS acted,
    count(*) FILTER (decision = 'notify_urgent') AS urgent, count(DISTINCT user_id) AS users,
    avg(confidence) AS mean_confidence
FROM valid
GROUP BY CUBE (day, valid.action_type)
HAVING count(*) > 0
