-- uses: raw_summaries
SELECT reply_id, CASE WHEN confidence IS NOT NULL THEN number::DOUBLE END AS stated_confidence,
    confidence
FROM raw_summaries
WHERE doc IS NOT NULL
