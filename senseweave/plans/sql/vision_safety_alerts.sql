-- uses: accepted_files, safety_answers
SELECT f.file_id, user_id, file_path AS media_ref, a.* EXCLUDE (reply_id, file_id, error),
    CASE WHEN is_empty THEN 'no_content' WHEN reply_id IS NULL THEN 'no_reply' ELSE error
    END AS error
FROM accepted_files AS f LEFT JOIN safety_answers AS a ON a.file_id = f.file_id AND NOT is_empty
WHERE modality = 'vision'
