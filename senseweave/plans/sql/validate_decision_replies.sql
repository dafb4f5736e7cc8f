-- uses: field_faults
WITH judged AS (
    SELECT *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN (doc->>'decision') NOT IN ('ignore', 'notify', 'notify_urgent')
                THEN 'enum:decision'
            WHEN (doc->>'action_type')
                NOT IN ('missing_item_alert', 'late_risk_alert', 'context_warning', 'none')
                THEN 'enum:action_type'
            WHEN (doc->>'priority') NOT IN ('low', 'medium', 'high') THEN 'enum:priority'
            WHEN (doc->>'confidence')::DOUBLE NOT BETWEEN 0 AND 1 THEN 'range:confidence'
        END AS error,
        CASE WHEN error IS NULL THEN doc END AS valid
    FROM field_faults
    WHERE task = 'decide'
)
SELECT reply_id, subject_id AS situation_id, (valid->>'should_act')::BOOLEAN AS should_act,
    valid->>'decision' AS decision, valid->>'action_type' AS action_type,
    valid->>'priority' AS priority, (valid->>'confidence')::DOUBLE AS confidence,
    valid->>'reason' AS reason, valid->>'message' AS message, error
FROM judged
