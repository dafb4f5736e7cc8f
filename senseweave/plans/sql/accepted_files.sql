-- The files that the producers take, each with the grid second after its capture.
-- uses: media_catalog
SELECT media_catalog.*, content, make_timestamp(epoch_us(modified_at)) AS captured_at,
    coalesce(size_bytes, 0) = 0 AS is_empty,
    (floor(epoch_us(modified_at) / 15000000)::BIGINT + 1) * 15 AS tick
FROM media_catalog JOIN media_files USING (file_id)
WHERE status = 'accepted'
