-- uses: judged_texts as texts, fired_rules
WITH compared AS (
    SELECT id, t.modality, coalesce(t.urgency, 'NONE') AS model_urgency,
        coalesce(arg_max(r.urgency, severity), 'NONE') AS rule_urgency
    FROM texts AS t LEFT JOIN fired_rules AS r USING (id)
    GROUP BY ALL
)
SELECT modality, model_urgency, rule_urgency, count(*) AS files,
    count(*) / sum(count(*)) OVER (PARTITION BY modality) AS share
FROM compared
GROUP BY modality, model_urgency, rule_urgency
