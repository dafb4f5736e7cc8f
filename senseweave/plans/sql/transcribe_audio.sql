-- uses: heard_clips
SELECT file_id, user_id, file_path AS audio_ref,
    regexp_replace(transcript, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')
        AS transcript,
    error
FROM heard_clips
