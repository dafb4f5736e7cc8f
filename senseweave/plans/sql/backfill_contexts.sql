-- uses: fuse_contexts
SELECT *, make_timestamp(context_id[5:]::BIGINT * 1000000)::DATE AS context_date FROM fuse_contexts
