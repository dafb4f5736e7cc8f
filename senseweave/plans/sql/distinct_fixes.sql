-- Each fix once, with its lower-cased label and whether its coordinates are usable.
SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(captured_at)) AS captured_at),
    nullif(lower(place_label), '') AS label,
    abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0) AS usable
FROM gps_fixes
