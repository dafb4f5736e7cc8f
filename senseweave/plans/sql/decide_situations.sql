-- uses: model_answers, validate_decision_replies
WITH answers AS (
    FROM validate_decision_replies
    WHERE reply_id IN (SELECT reply_id FROM model_answers WHERE task = 'decide')
)
SELECT DISTINCT situation_id, user_id, answers.* EXCLUDE (reply_id, situation_id, error),
    CASE WHEN reply_id IS NULL THEN 'no_reply' ELSE error END AS error
FROM situations LEFT JOIN answers USING (situation_id)
