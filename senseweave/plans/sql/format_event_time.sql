-- uses: next_boundary
SELECT file_id, tick_second,
    strftime(make_timestamp(tick_second * 1000000), '%Y-%m-%dT%H:%M:%S') AS "timestamp"
FROM next_boundary
