-- uses: decide_situations, timed_situations
SELECT situation_id, user_id, timestamp_end, decision, action_type, priority, message
FROM decide_situations JOIN timed_situations USING (situation_id, user_id)
WHERE should_act AND decision != 'ignore'
