-- uses: audio_safety_alerts, vision_safety_alerts
SELECT file_id, user_id, modality, file_path, alert, urgency, hazard, evidence, recommended_action,
    verdicts.status, confidence, error
FROM (FROM audio_safety_alerts UNION ALL BY NAME FROM vision_safety_alerts) AS verdicts
JOIN accepted_files USING (file_id, user_id)
