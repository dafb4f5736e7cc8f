-- uses: fuse_contexts
WITH runs AS (
    SELECT printf('ctx_%012d', bucket) AS context_id, user_id,
        CASE WHEN arrived_at < '2025-03-11' AND topic != 'audio_stream' THEN 1 ELSE 2 END AS run
    FROM fusion_input
)
SELECT contexts.*, min(run) AS first_run, max(run) AS last_run
FROM fuse_contexts AS contexts JOIN runs USING (context_id, user_id)
GROUP BY ALL
