-- uses: raw_summaries
WITH judged AS (
    SELECT *,
        CASE
            WHEN body IS NULL THEN 'no_body'
            WHEN doc IS NULL THEN 'not_json'
            WHEN json_type(list) != 'ARRAY' THEN 'bad_list'
            WHEN summary IS NULL THEN 'bad_summary'
            WHEN confidence IS NULL THEN 'bad_confidence'
        END AS error
    FROM raw_summaries
)
SELECT reply_id, file_id, task,
    CASE WHEN error IS NULL THEN COLUMNS(['items', 'summary', 'confidence']) END, error
FROM judged
