SELECT file_id, make_timestamp(epoch_us(modified_at)) AS modified_at,
    (floor(epoch_us(modified_at) / 15000000)::BIGINT + 1) * 15 AS tick_second
FROM media_files
