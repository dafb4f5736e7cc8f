-- Each accepted clip as an event, or with the reason why it is none.
-- uses: heard_clips, summarize_transcripts
SELECT c.file_id, user_id, 'speech_to_text' AS source,
    strftime(make_timestamp(tick * 1000000), '%Y-%m-%dT%H:%M:%S') AS "timestamp",
    summary AS transcript, keywords, confidence, file_path AS audio_ref,
    coalesce(c.error, s.error) AS error
FROM heard_clips AS c
LEFT JOIN summarize_transcripts AS s ON s.file_id = c.file_id AND c.error IS NULL
