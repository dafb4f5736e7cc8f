-- The calendar with its times as UTC wall-clock values.
SELECT * REPLACE (
    make_timestamp(epoch_us(starts_at)) AS starts_at, make_timestamp(epoch_us(ends_at)) AS ends_at
)
FROM calendar_entries
