-- Each distinct fix as an event, or with the reason why it is none.
SELECT DISTINCT fix_id, user_id, 'gps' AS source,
    strftime(
        make_timestamp((floor(epoch_us(captured_at) / 15000000)::BIGINT + 1) * 15000000),
        '%Y-%m-%dT%H:%M:%S'
    ) AS "timestamp",
    latitude, longitude, place_label, zone_type,
    CASE WHEN captured_at IS NULL THEN 'no_time' END AS error
FROM gps_fixes
