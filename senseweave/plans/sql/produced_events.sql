-- The published events, ready for fusion.
-- uses: producer_inputs
SELECT *, input_id AS message_id, epoch("timestamp"::TIMESTAMP)::BIGINT AS sec, sec AS bucket
FROM producer_inputs
WHERE error IS NULL AND sec >= 0
