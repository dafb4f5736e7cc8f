-- uses: location_events
SELECT * EXCLUDE (error) FROM location_events WHERE error IS NULL
