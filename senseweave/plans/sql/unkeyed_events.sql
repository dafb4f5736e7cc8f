-- The events as if one configured user had sent them all.
-- uses: sensor_events
SELECT * REPLACE ('user_001' AS user_id) FROM sensor_events
