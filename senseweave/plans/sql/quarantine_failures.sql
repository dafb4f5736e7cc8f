-- uses: producer_inputs
SELECT topic, input_id, user_id, error AS reason FROM producer_inputs WHERE error IS NOT NULL
