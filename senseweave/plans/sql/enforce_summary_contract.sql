-- uses: clean_media_replies
WITH limits(task, fewest, most, nothing_to_report) AS (VALUES
    ('describe', 1, 6, 'No actionable visual context visible.'),
    ('summarize', 2, 5, 'No actionable audio context detected.')
), held AS (
    SELECT *, summary IN ('', nothing_to_report) AS silent,
        CASE WHEN silent AND task = 'summarize' THEN [] ELSE items[:most] END AS kept
    FROM clean_media_replies JOIN limits USING (task)
    WHERE error IS NULL
)
SELECT reply_id, task, CASE WHEN silent THEN nothing_to_report ELSE summary END AS summary,
    kept AS items, len(kept) < len(held.items) AS shortened,
    NOT silent AND len(kept) < fewest AS too_few
FROM held
