-- The latest version of each well-formed context, with its epoch second.
SELECT *, context_id[5:]::BIGINT AS sec
FROM context_updates
WHERE regexp_full_match(context_id, 'ctx_[0-9]{12}')
QUALIFY row_number() OVER (PARTITION BY user_id, context_id ORDER BY update_id DESC) = 1
