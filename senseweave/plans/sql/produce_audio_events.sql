-- uses: audio_events
SELECT * EXCLUDE (error) FROM audio_events WHERE error IS NULL
