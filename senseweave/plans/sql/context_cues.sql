-- Each current context with each of its cues.
-- uses: context_texts as texts, matched_cues
SELECT user_id, context_id, sec, modality, cue, min(cue_rank) AS cue_rank,
    list_sort(list(DISTINCT term)) AS matched_terms
FROM matched_cues JOIN current_contexts ON id = update_id
GROUP BY ALL
