-- uses: flatten_situations
SELECT situation_id, user_id, timestamp_end, flatten_situations.* EXCLUDE (situation_id)
FROM situations JOIN flatten_situations USING (situation_id)
