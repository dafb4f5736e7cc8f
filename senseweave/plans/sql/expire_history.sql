-- What a cutoff at the start of 2025-03-06 removes and keeps, per table and user.
WITH by_context AS (
    SELECT 'context_updates' AS table_name, user_id, context_id FROM context_updates
    UNION ALL SELECT 'question_replies', user_id, context_id FROM question_replies
    UNION ALL SELECT 'minutes_replies', user_id, context_id FROM minutes_replies
), by_text AS (
    SELECT 'situations' AS table_name, user_id, timestamp_start FROM situations
    UNION ALL SELECT 'window_replies', user_id, timestamp_start FROM window_replies
    UNION ALL SELECT 'decision_replies', user_id, timestamp_start FROM decision_replies
    LEFT JOIN (SELECT DISTINCT ON (situation_id) * FROM situations) USING (situation_id)
), dated AS (
    SELECT table_name, user_id, CASE WHEN regexp_full_match(context_id, 'ctx_[0-9]{12}')
        THEN try_cast(context_id[5:] AS BIGINT) * 1000000 END AS micros
    FROM by_context
    UNION ALL SELECT table_name, user_id,
        CASE WHEN year(stated) >= 1970 AND strftime(stated, '%Y-%m-%dT%H:%M:%S') = timestamp_start
        THEN epoch_us(stated) END
    FROM (SELECT *, try_strptime(timestamp_start, '%Y-%m-%dT%H:%M:%S') AS stated FROM by_text)
    UNION ALL SELECT 'gps_fixes', user_id, epoch_us(captured_at) FROM gps_fixes
    UNION ALL SELECT 'media_files', user_id, epoch_us(modified_at) FROM media_files
    UNION ALL SELECT 'media_replies', user_id, epoch_us(modified_at)
    FROM media_replies LEFT JOIN media_files USING (file_id)
)
SELECT table_name, coalesce(user_id, 'unknown') AS user_id,
    count(*) FILTER (expired) AS removed,
    count(*) FILTER (expired IS NOT TRUE) AS kept,
    count(*) FILTER (micros IS NULL) AS undated,
    make_timestamp(min(micros) FILTER (NOT expired)) AS oldest_kept_at
FROM (SELECT *, micros < epoch_us(TIMESTAMP '2025-03-06') AS expired FROM dated)
GROUP BY 1, 2
