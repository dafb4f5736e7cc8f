-- uses: appointments, distinct_fixes
SELECT entry_id, e.user_id, count(label) AS fixes,
    count(*) FILTER (label = lower(e.place_label)) AS fixes_at_place,
    min(captured_at) FILTER (label = lower(e.place_label)) AS first_seen_at,
    CASE
        WHEN fixes = 0 THEN 'unknown'
        WHEN fixes_at_place >= fixes / 2 THEN 'attended'
        ELSE 'missed'
    END AS status
FROM appointments AS e
LEFT JOIN distinct_fixes AS f
    ON f.user_id = e.user_id AND captured_at >= starts_at AND captured_at < ends_at
WHERE e.place_label != '' AND ends_at > starts_at
GROUP BY entry_id, e.user_id
