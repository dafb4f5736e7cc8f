-- uses: typed_messages
SELECT message_id, topic, user_id, arrived_at, payload FROM typed_messages
