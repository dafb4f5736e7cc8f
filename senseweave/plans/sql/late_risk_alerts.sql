-- uses: appointments, distinct_fixes
SELECT entry_id, user_id, starts_at - INTERVAL 10 MINUTE AS checked_at,
    e.place_label AS expected_place, urgency, fix_id, f.place_label AS current_place
FROM appointments AS e JOIN distinct_fixes AS f USING (user_id)
WHERE e.place_label != '' AND f.place_label != ''
    AND captured_at BETWEEN checked_at - INTERVAL 30 MINUTE AND checked_at
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY captured_at DESC, fix_id DESC) = 1
    AND lower(expected_place) != lower(current_place)
