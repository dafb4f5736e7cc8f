-- uses: context_hazards
SELECT user_id, a.context_id, hazard, v.context_id AS vision_context_id,
    v.sec - a.sec AS offset_seconds,
    CASE WHEN a.severity > v.severity THEN a.urgency ELSE v.urgency END AS urgency
FROM context_hazards AS a JOIN context_hazards AS v USING (user_id, hazard)
WHERE a.modality = 'audio' AND v.modality = 'vision' AND abs(v.sec - a.sec) <= 30
QUALIFY row_number() OVER (
    PARTITION BY user_id, a.context_id, hazard
    ORDER BY abs(v.sec - a.sec), v.sec, greatest(a.severity, v.severity) DESC
) = 1
