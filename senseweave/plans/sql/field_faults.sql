-- Each decision or safety call with its first fault of syntax or shape.
-- uses: model_calls
WITH fields(task, place, field, kind, form) AS (VALUES
    ('decide', 1, 'should_act', 'BOOLEAN', NULL),
    ('decide', 2, 'decision', 'VARCHAR', NULL),
    ('decide', 3, 'action_type', 'VARCHAR', NULL),
    ('decide', 4, 'priority', 'VARCHAR', NULL),
    ('decide', 5, 'confidence', 'U?BIGINT|DOUBLE', NULL),
    ('decide', 6, 'reason', 'VARCHAR', NULL),
    ('decide', 7, 'message', 'VARCHAR', NULL),
    ('safety', 1, 'alert', 'BOOLEAN', NULL),
    ('safety', 2, 'urgency', 'VARCHAR', 'true'),
    ('safety', 3, 'hazard', 'VARCHAR', 'true'),
    ('safety', 4, 'evidence', 'VARCHAR', 'true'),
    ('safety', 5, 'recommended_action', 'VARCHAR', 'true'),
    ('safety', 6, 'status', 'VARCHAR', 'false'),
    ('safety', 7, 'confidence', 'U?BIGINT|DOUBLE', NULL)
)
SELECT task, reply_id, subject_id, doc,
    any_value(
        CASE
            WHEN body IS NULL THEN 'no_body'
            WHEN doc IS NULL THEN 'not_json'
            WHEN form != (doc->>'alert') THEN NULL
            WHEN NOT json_exists(doc, field) THEN 'missing:' || field
            WHEN NOT regexp_full_match(json_type(doc, field), kind) THEN 'type:' || field
        END
        ORDER BY place
    ) AS fault
FROM model_calls JOIN fields USING (task)
GROUP BY ALL
