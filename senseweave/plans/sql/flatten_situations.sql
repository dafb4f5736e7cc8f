SELECT DISTINCT situation_id,
    state.location.value AS location,
    state.activity.value AS activity,
    state.activity.confidence AS activity_confidence,
    objects['keys'].present AS keys_present,
    objects['keys'].confidence AS keys_confidence,
    objects['bag'].present AS bag_present,
    objects['bag'].confidence AS bag_confidence,
    situations.intent.type AS intent,
    situations.intent.confidence AS intent_confidence,
    constraints.calendar_event, constraints.time_to_event_min, constraints.urgency,
    signals.video_summary, signals.audio_summary
FROM situations
