-- uses: accepted_files, model_answers, clean_media_replies
WITH answers AS (
    FROM clean_media_replies SEMI JOIN model_answers USING (task, reply_id) WHERE task = 'describe'
)
SELECT f.file_id, user_id, file_path AS media_ref, items AS objects, summary AS scene_description,
    confidence,
    CASE WHEN is_empty THEN 'no_content' WHEN reply_id IS NULL THEN 'no_reply' ELSE error
    END AS error
FROM accepted_files AS f LEFT JOIN answers AS a ON a.file_id = f.file_id AND NOT is_empty
WHERE modality = 'vision'
