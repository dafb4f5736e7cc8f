-- The timed, usable fixes, each as a point on the unit sphere and numbered along its track.
-- uses: distinct_fixes
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY captured_at, fix_id) AS turn,
    [
        cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)),
        sin(radians(latitude))
    ] AS point
FROM distinct_fixes
WHERE usable AND captured_at IS NOT NULL
