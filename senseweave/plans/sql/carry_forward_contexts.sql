-- uses: current_contexts
SELECT c.user_id, c.context_id,
    coalesce(arg_max(d.vision, d.sec) FILTER (d.vision."timestamp" NOTNULL), c.vision) AS vision,
    coalesce(arg_max(d.audio, d.sec) FILTER (d.audio."timestamp" NOTNULL), c.audio) AS audio,
    coalesce(arg_max(d.location, d.sec) FILTER (d.location."timestamp" NOTNULL), c.location)
        AS location,
    min(c.sec - d.sec) FILTER (d.vision."timestamp" NOTNULL) AS vision_age,
    min(c.sec - d.sec) FILTER (d.audio."timestamp" NOTNULL) AS audio_age,
    min(c.sec - d.sec) FILTER (d.location."timestamp" NOTNULL) AS location_age
FROM current_contexts AS c
JOIN current_contexts AS d ON d.user_id = c.user_id AND d.sec BETWEEN c.sec - 60 AND c.sec
GROUP BY c.user_id, c.context_id, c.vision, c.audio, c.location
