-- uses: context_cues
SELECT user_id, context_id,
    first(cue ORDER BY cue_rank, cue) FILTER (modality = 'audio') AS audio_cue,
    first(cue ORDER BY cue_rank, cue) FILTER (modality = 'vision') AS vision_cue
FROM current_contexts LEFT JOIN context_cues USING (user_id, context_id)
GROUP BY ALL
