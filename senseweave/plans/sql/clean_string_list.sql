-- uses: raw_summaries
SELECT reply_id, CASE WHEN json_type(list) = 'ARRAY' THEN list->>'$[*]' END AS stated_items, items
FROM raw_summaries
WHERE doc IS NOT NULL
