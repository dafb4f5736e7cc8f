-- The hazard rules whose terms all occur in a table texts.
WITH spoken AS (
    SELECT *, array_to_string(regexp_extract_all(lower(text), '[\pL\pN]+'), ' ') AS words FROM texts
), phrases AS (
    SELECT rule_id, modality, generate_subscripts(terms, 1) AS place,
        array_to_string(regexp_extract_all(lower(unnest(terms)), '[\pL\pN]+'), ' ') AS phrase
    FROM hazard_rules
), found AS (
    SELECT id, rule_id, count(DISTINCT place) AS matched
    FROM spoken JOIN phrases USING (modality)
    WHERE phrase != '' AND contains(' ' || words || ' ', ' ' || phrase || ' ')
    GROUP BY ALL
)
SELECT *, list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], urgency) AS severity
FROM found JOIN hazard_rules USING (rule_id)
WHERE matched = len(terms) AND severity > 0
