-- uses: current_contexts
WITH flagged AS (
    SELECT *, vision."timestamp" NOTNULL AS sees, audio."timestamp" NOTNULL AS hears,
        location."timestamp" NOTNULL AS placed
    FROM current_contexts
)
SELECT user_id, make_timestamp(sec * 1000000)::DATE AS context_date, count(*) AS contexts,
    count(*) FILTER (sees) AS with_vision,
    count(*) FILTER (hears) AS with_audio,
    count(*) FILTER (placed) AS with_location,
    count(*) FILTER (sees AND hears AND placed) AS complete,
    avg(vision.confidence) FILTER (sees AND vision.confidence BETWEEN 0 AND 1) AS vision_confidence,
    avg(audio.confidence) FILTER (hears AND audio.confidence BETWEEN 0 AND 1) AS audio_confidence
FROM flagged
GROUP BY ALL
