-- uses: event_texts as texts, fired_rules
SELECT DISTINCT user_id, event_time, rule_id, modality, hazard, urgency, escalate,
    recommended_action
FROM fired_rules JOIN sensor_events ON id = message_id
