-- uses: produced_events as fusion_input, first_value_fusion
SELECT * FROM first_value_fusion
