-- uses: raw_summaries
SELECT reply_id, list_sort(json_keys(doc)) AS keys,
    CASE WHEN body IS NULL THEN 'no_body' WHEN doc IS NULL THEN 'not_json' END AS error
FROM raw_summaries
