-- uses: context_cues
WITH zones AS (
    SELECT user_id, make_timestamp(sec * 1000000)::DATE AS context_date,
        coalesce(location.zone_type, 'unknown') AS zone_type,
        15 * count(*) AS worn_seconds, 15 * count(cue) AS meeting_seconds
    FROM current_contexts
    LEFT JOIN (SELECT DISTINCT user_id, context_id, cue FROM context_cues WHERE cue = 'meeting')
        USING (user_id, context_id)
    GROUP BY ALL
)
SELECT *, worn_seconds / sum(worn_seconds) OVER (PARTITION BY user_id, context_date) AS share
FROM zones
