-- Each accepted clip with its verbatim transcript, or the reason why it has none.
-- uses: accepted_files, model_answers
SELECT file_id, user_id, file_path, tick, body AS transcript,
    CASE WHEN is_empty THEN 'no_content' WHEN body IS NULL THEN 'no_transcript' END AS error
FROM accepted_files
LEFT JOIN model_answers ON subject_id = file_id AND task = 'transcribe' AND NOT is_empty
WHERE modality = 'audio'
