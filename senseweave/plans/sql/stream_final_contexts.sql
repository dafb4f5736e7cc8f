-- uses: events_in_time as fusion_input, first_value_fusion
SELECT * FROM first_value_fusion
