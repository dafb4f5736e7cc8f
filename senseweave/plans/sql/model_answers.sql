-- The latest call with a body, per task and subject.
-- uses: model_calls
SELECT task, subject_id, max(reply_id) AS reply_id, arg_max(body, reply_id) AS body
FROM model_calls
WHERE body IS NOT NULL
GROUP BY task, subject_id
