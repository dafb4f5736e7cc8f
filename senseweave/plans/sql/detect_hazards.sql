-- uses: context_hazards
SELECT user_id, context_id, rule_id, modality, hazard, urgency, escalate FROM context_hazards
