-- uses: context_cues
SELECT user_id, context_id, cue, cue_rank, matched_terms FROM context_cues WHERE modality = 'audio'
