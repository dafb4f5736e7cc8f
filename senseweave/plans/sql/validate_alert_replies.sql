-- uses: field_faults
WITH judged AS (
    SELECT *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN (doc->>'alert') = 'true'
                AND (doc->>'urgency') NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
                THEN 'enum:urgency'
            WHEN (doc->>'confidence')::DOUBLE NOT BETWEEN 0 AND 1 THEN 'range:confidence'
        END AS error,
        CASE WHEN error IS NULL THEN doc END AS valid,
        (valid->>'alert')::BOOLEAN AS alert,
        CASE WHEN alert THEN doc END AS raised
    FROM field_faults
    WHERE task = 'safety'
)
SELECT reply_id, subject_id AS file_id, alert, raised->>'urgency' AS urgency,
    raised->>'hazard' AS hazard, raised->>'evidence' AS evidence,
    raised->>'recommended_action' AS recommended_action,
    CASE WHEN NOT alert THEN valid->>'status' END AS status,
    (valid->>'confidence')::DOUBLE AS confidence, error
FROM judged
