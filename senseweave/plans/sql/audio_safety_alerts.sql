-- uses: heard_clips, safety_answers
SELECT c.file_id, user_id, transcript, a.* EXCLUDE (reply_id, file_id, error),
    coalesce(c.error, CASE WHEN reply_id IS NULL THEN 'no_reply' END, a.error) AS error
FROM heard_clips AS c LEFT JOIN safety_answers AS a ON a.file_id = c.file_id AND c.error IS NULL
