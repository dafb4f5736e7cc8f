-- uses: sensor_events
SELECT message_id, coalesce(vision.objects, audio.keywords) AS sent_items,
    coalesce(sent_items, []) AS items
FROM sensor_events
WHERE topic != 'location_stream'
