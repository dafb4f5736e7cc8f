-- uses: decide_situations, flatten_situations
SELECT situation_id,
    NOT (should_act AND decision != 'ignore' AND action_type != 'none')
        AND NOT (NOT should_act AND decision = 'ignore' AND action_type = 'none') AS contradictory,
    count(*) OVER same_features AS group_size,
    count(DISTINCT (should_act, decision, action_type, priority)) OVER same_features AS outcomes
FROM decide_situations JOIN flatten_situations USING (situation_id)
WHERE error IS NULL
WINDOW same_features AS (
    PARTITION BY location, activity, activity_confidence, keys_present, keys_confidence,
        bag_present, bag_confidence, intent, intent_confidence, calendar_event, time_to_event_min,
        urgency, video_summary, audio_summary
)
QUALIFY contradictory OR outcomes > 1
