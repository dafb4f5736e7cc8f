-- uses: judge_safety_with_model, distinct_fixes
WITH alerts AS (
    SELECT file_id, user_id, captured_at AS alerted_at, urgency, hazard
    FROM judge_safety_with_model JOIN accepted_files USING (file_id, user_id)
    WHERE alert
)
SELECT a.*, fix_id, latitude, longitude, place_label
FROM alerts AS a
LEFT JOIN distinct_fixes AS f
    ON f.user_id = a.user_id AND usable
    AND captured_at BETWEEN alerted_at - INTERVAL 15 MINUTE AND alerted_at
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY captured_at DESC, fix_id DESC) = 1
