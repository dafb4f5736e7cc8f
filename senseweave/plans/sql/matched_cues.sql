-- The cue terms that occur in a table texts.
WITH spoken AS (
    SELECT *, array_to_string(regexp_extract_all(lower(text), '[\pL\pN]+'), ' ') AS words FROM texts
), terms AS (
    SELECT *, array_to_string(regexp_extract_all(lower(term), '[\pL\pN]+'), ' ') AS phrase
    FROM cue_terms
)
SELECT DISTINCT id, modality, cue, cue_rank, term
FROM spoken JOIN terms USING (modality)
WHERE phrase != '' AND contains(' ' || words || ' ', ' ' || phrase || ' ')
