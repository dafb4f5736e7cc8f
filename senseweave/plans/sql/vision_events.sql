-- Each accepted image as an event, or with the reason why it is none.
-- uses: describe_images
SELECT file_id, user_id, 'vlm' AS source,
    strftime(make_timestamp(tick * 1000000), '%Y-%m-%dT%H:%M:%S') AS "timestamp",
    objects, scene_description, confidence, media_ref, error
FROM describe_images JOIN accepted_files USING (file_id, user_id)
