-- uses: decode_location
WITH accepted AS (
    SELECT *
    FROM decode_location
    WHERE event_time IS NOT NULL AND zone_type != ''
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY user_id ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT message_id, user_id, event_time, lag(event_time) OVER log AS previous_time,
    lag(zone_type) OVER log AS from_zone, zone_type AS to_zone, place_label
FROM accepted
WINDOW log AS (PARTITION BY user_id ORDER BY message_id)
QUALIFY from_zone != to_zone
