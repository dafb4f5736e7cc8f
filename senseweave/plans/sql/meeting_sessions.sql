-- uses: context_cues
WITH gaps AS (
    SELECT user_id, sec, audio.keywords,
        sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) AS gap
    FROM current_contexts
    SEMI JOIN (FROM context_cues WHERE cue = 'meeting') USING (user_id, context_id)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 120) OVER (PARTITION BY user_id ORDER BY sec) AS number
    FROM gaps
), mentions AS (
    SELECT user_id, number, keyword, count(DISTINCT sec) AS holders
    FROM (SELECT *, lower(unnest(keywords)) AS keyword FROM numbered)
    WHERE keyword != ''
    GROUP BY ALL
), tops AS (
    SELECT user_id, number, list(keyword ORDER BY holders DESC, keyword)[:5] AS top
    FROM mentions
    GROUP BY ALL
)
SELECT user_id, make_timestamp(min(sec) * 1000000) AS started_at,
    make_timestamp((max(sec) + 15) * 1000000) AS ended_at, count(*) AS contexts,
    coalesce(any_value(top), []) AS top_keywords
FROM numbered LEFT JOIN tops USING (user_id, number)
GROUP BY user_id, number
HAVING count(*) >= 4
