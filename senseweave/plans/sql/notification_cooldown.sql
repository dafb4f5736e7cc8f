-- uses: stream_decisions
WITH RECURSIVE queue AS (
    SELECT situation_id, user_id, action_type, decision, ended_at AS decided_at,
        row_number() OVER (PARTITION BY user_id, action_type ORDER BY ended_at, situation_id)
            AS turn
    FROM stream_decisions JOIN timed_situations USING (situation_id, user_id)
    WHERE ended_at IS NOT NULL
), paced AS (
    SELECT *, {'id': situation_id, 'time': decided_at} AS last_sent FROM queue WHERE turn = 1
    UNION ALL
    SELECT q.*,
        CASE WHEN q.decision = 'notify_urgent'
            OR q.decided_at >= last_sent.time + INTERVAL 10 MINUTE
            THEN {'id': q.situation_id, 'time': q.decided_at} ELSE last_sent
        END
    FROM paced AS p JOIN queue AS q
        ON (q.user_id, q.action_type, q.turn) = (p.user_id, p.action_type, p.turn + 1)
)
SELECT situation_id, user_id, action_type, decided_at, last_sent.id = situation_id AS sent,
    nullif(last_sent.id, situation_id) AS suppressed_by
FROM paced
