-- uses: current_contexts
WITH searches AS (
    SELECT search_text, unnest(string_split(search_text, ' ')) AS word
    FROM (VALUES ('keys door'), ('budget deadline'), ('water bottle')) AS given(search_text)
), texts AS (
    SELECT user_id, context_id, count(*) OVER (PARTITION BY user_id) AS contexts,
        concat_ws(' ', vision.scene_description, array_to_string(vision.objects, ' '),
            audio.transcript, array_to_string(audio.keywords, ' ')) AS text
    FROM current_contexts
), words AS (
    SELECT DISTINCT * EXCLUDE (text), unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word
    FROM texts
), weighed AS (
    SELECT *, ln(1 + contexts / count(*) OVER (PARTITION BY user_id, word)) AS weight FROM words
)
SELECT user_id, search_text,
    row_number() OVER (
        PARTITION BY user_id, search_text ORDER BY sum(weight) DESC, context_id DESC
    )::INT AS hit_rank,
    context_id, sum(weight) AS score
FROM weighed JOIN searches USING (word)
GROUP BY user_id, search_text, context_id
QUALIFY hit_rank <= 5
