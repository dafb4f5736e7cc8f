-- uses: accepted_files, unusable_replies
WITH work AS (
    SELECT unnest(CASE modality
        WHEN 'vision' THEN ['describe', 'safety'] ELSE ['transcribe', 'summarize', 'safety']
    END) AS task, file_id AS subject_id
    FROM accepted_files
    WHERE NOT is_empty
    UNION
    SELECT 'decide', situation_id FROM situations
)
SELECT task, subject_id,
    CASE
        WHEN count(reply_id) = 0 THEN 'never_called'
        WHEN count(body) = 0 THEN 'call_failed'
        WHEN first(unusable ORDER BY reply_id DESC) FILTER (body IS NOT NULL) THEN 'bad_reply'
    END AS reason,
    count(reply_id) AS attempts, max(requested_at) AS last_attempt_at
FROM work
LEFT JOIN model_calls USING (task, subject_id)
LEFT JOIN unusable_replies USING (task, reply_id)
GROUP BY task, subject_id
HAVING reason IS NOT NULL
