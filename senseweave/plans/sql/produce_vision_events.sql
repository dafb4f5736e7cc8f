-- uses: vision_events
SELECT * EXCLUDE (error) FROM vision_events WHERE error IS NULL
