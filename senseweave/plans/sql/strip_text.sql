SELECT DISTINCT reply_id, body,
    regexp_replace(body, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$', '', 'g')
        AS transcript
FROM media_replies
WHERE task = 'transcribe'
