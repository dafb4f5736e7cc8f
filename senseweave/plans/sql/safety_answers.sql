-- The validated answer of the safety model for each file.
-- uses: model_answers, validate_alert_replies
SELECT *
FROM validate_alert_replies
WHERE reply_id IN (SELECT reply_id FROM model_answers WHERE task = 'safety')
