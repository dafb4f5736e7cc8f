WITH named AS (
    SELECT *, string_split(string_split(file_path, '/')[-1], '.') AS parts,
        CASE WHEN array_to_string(parts[:-2], '.') != '' THEN nullif(lower(parts[-1]), '')
        END AS extension,
        CASE
            WHEN contains(file_path, '/') THEN 'subfolder'
            WHEN modality = 'vision' AND extension IN ('jpg', 'jpeg', 'png', 'webp') THEN 'accepted'
            WHEN modality = 'audio' AND extension IN ('mp3', 'wav', 'm4a', 'flac', 'ogg')
                THEN 'accepted'
            ELSE 'unsupported'
        END AS status
    FROM media_files
)
SELECT file_id, user_id, modality, file_path, extension, status,
    octet_length(content) AS size_bytes,
    CASE WHEN status = 'accepted'
        THEN row_number() OVER (PARTITION BY user_id, modality, status ORDER BY file_path, file_id)
    END AS scan_order
FROM named
