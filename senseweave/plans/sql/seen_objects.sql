-- Each current context with each distinct, lower-cased object in it.
-- uses: current_contexts
SELECT DISTINCT user_id, sec, vision.media_ref, location.zone_type, lower(item) AS object_name
FROM (SELECT *, unnest(vision.objects) AS item FROM current_contexts)
WHERE item != ''
