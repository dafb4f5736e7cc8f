-- Each situation once, with the time of its end if that is valid.
WITH parsed AS (
    SELECT DISTINCT ON (situation_id) *, try_strptime(timestamp_end, '%Y-%m-%dT%H:%M:%S') AS stated
    FROM situations
)
SELECT * EXCLUDE (stated),
    CASE WHEN year(stated) >= 1970 AND strftime(stated, '%Y-%m-%dT%H:%M:%S') = timestamp_end
        THEN stated
    END AS ended_at
FROM parsed
