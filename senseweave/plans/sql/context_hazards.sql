-- Each current context with each rule that it fires.
-- uses: context_texts as texts, fired_rules
SELECT * FROM fired_rules JOIN current_contexts ON id = update_id
