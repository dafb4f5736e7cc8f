-- uses: events_not_late as fusion_input, first_value_fusion
SELECT * FROM first_value_fusion
