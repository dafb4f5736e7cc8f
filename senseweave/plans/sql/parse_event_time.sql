-- uses: parsed_messages
SELECT message_id, doc->>'timestamp' AS time_text, event_time FROM parsed_messages
