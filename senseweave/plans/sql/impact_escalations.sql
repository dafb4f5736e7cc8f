-- uses: context_hazards
WITH heard AS (
    SELECT DISTINCT user_id, context_id, sec, hazard FROM context_hazards WHERE modality = 'audio'
), follow_ups AS (
    SELECT * FROM heard WHERE hazard = 'distress'
    UNION ALL
    SELECT user_id, context_id, sec, 'silence'
    FROM current_contexts
    WHERE audio.transcript = 'No actionable audio context detected.'
)
SELECT i.user_id, i.context_id, f.context_id AS follow_context_id, f.hazard AS followed_by,
    f.sec - i.sec AS delay_seconds
FROM heard AS i JOIN follow_ups AS f ON f.user_id = i.user_id AND f.sec - i.sec BETWEEN 1 AND 30
WHERE i.hazard = 'impact'
QUALIFY row_number() OVER (PARTITION BY i.user_id, i.context_id ORDER BY f.sec, f.hazard) = 1
