-- Each image or audio summary with its parts picked out and stripped, but not yet judged.
-- uses: model_calls
WITH picked AS (
    SELECT *, '^[\s\pZ\x0b\x1c-\x1f\x85]+|[\s\pZ\x0b\x1c-\x1f\x85]+$' AS outer_space,
        CASE task WHEN 'describe' THEN doc->'objects' ELSE doc->'keywords' END AS list,
        CASE task WHEN 'describe' THEN doc->>'scene_description' ELSE doc->>'transcript' END AS text
    FROM model_calls
    WHERE task IN ('describe', 'summarize')
), stripped AS (
    SELECT *, regexp_replace(doc->>'confidence', outer_space, '', 'g') AS number,
        [regexp_replace(item, outer_space, '', 'g') FOR item IN (list->>'$[*]')] AS entries
    FROM picked
)
SELECT reply_id, subject_id AS file_id, task, body, doc, list, number,
    coalesce([entry FOR entry IN entries IF entry != ''], []) AS items,
    regexp_replace(text, outer_space, '', 'g') AS summary,
    CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN least(1, greatest(0, number::DOUBLE))
    END AS confidence
FROM stripped
