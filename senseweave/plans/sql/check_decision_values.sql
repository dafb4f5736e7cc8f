-- uses: validate_decision_replies
SELECT reply_id, error
FROM validate_decision_replies
WHERE error IS NULL OR error LIKE 'enum:%' OR error LIKE 'range:%'
