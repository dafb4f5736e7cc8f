-- uses: media_catalog
SELECT file_id, file_path AS media_ref,
    CASE WHEN extension IN ('png', 'webp', 'gif', 'bmp', 'tiff', 'heic')
        THEN 'image/' || extension ELSE 'image/jpeg'
    END AS mime_type,
    'data:' || mime_type || ';base64,' || base64(content) AS data_url
FROM media_catalog JOIN media_files USING (file_id, file_path, modality)
WHERE modality = 'vision' AND content IS NOT NULL
