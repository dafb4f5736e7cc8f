-- uses: latest_events as chosen_sections, whole_sections
SELECT * FROM whole_sections
