-- uses: model_answers, clean_media_replies
WITH answers AS (
    FROM clean_media_replies SEMI JOIN model_answers USING (task, reply_id) WHERE task = 'summarize'
)
SELECT subject_id AS file_id,
    regexp_replace(body, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')
        AS transcript,
    summary, items AS keywords, confidence,
    CASE WHEN a.reply_id IS NULL THEN 'no_reply' ELSE error END AS error
FROM model_answers AS t LEFT JOIN answers AS a ON a.file_id = subject_id
WHERE t.task = 'transcribe'
