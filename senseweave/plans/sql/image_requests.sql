-- uses: accepted_files
SELECT file_id, file_path AS media_ref, 'image/' || replace(extension, 'jpg', 'jpeg') AS mime_type,
    'data:' || mime_type || ';base64,' || base64(content) AS data_url
FROM accepted_files
WHERE modality = 'vision' AND content IS NOT NULL
