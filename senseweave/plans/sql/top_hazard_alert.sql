-- uses: context_hazards
SELECT user_id, context_id, rule_id IS NOT NULL AS alert, urgency, hazard,
    CASE modality WHEN 'audio' THEN c.audio.transcript WHEN 'vision' THEN c.vision.scene_description
    END AS evidence,
    recommended_action,
    CASE WHEN rule_id IS NULL THEN 'No immediate danger detected' END AS status,
    CASE modality WHEN 'audio' THEN c.audio.confidence WHEN 'vision' THEN c.vision.confidence
    END AS confidence,
    coalesce(bool_or(h.escalate) OVER (PARTITION BY user_id, context_id), false) AS escalate
FROM current_contexts AS c LEFT JOIN context_hazards AS h USING (user_id, context_id)
QUALIFY row_number() OVER (PARTITION BY user_id, context_id ORDER BY severity DESC, rule_id) = 1
