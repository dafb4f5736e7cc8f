-- The calls whose body fails the checks of its task.
-- uses: clean_media_replies, validate_alert_replies, validate_decision_replies
SELECT task, reply_id, true AS unusable
FROM (
    SELECT task, reply_id, error FROM clean_media_replies
    UNION ALL SELECT 'safety', reply_id, error FROM validate_alert_replies
    UNION ALL SELECT 'decide', reply_id, error FROM validate_decision_replies
)
WHERE error != 'no_body'
