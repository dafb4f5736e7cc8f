-- uses: current_contexts
SELECT context_id, user_id, created_at, vision, audio, location,
    make_timestamp(sec * 1000000) AS bucket_start,
    (
        SELECT count(DISTINCT update_id) FROM context_updates AS log
        WHERE log.user_id = latest.user_id AND log.context_id = latest.context_id
    ) AS versions
FROM current_contexts AS latest
