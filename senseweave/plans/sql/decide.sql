-- uses: decide_situations
SELECT decide_situations.*, body
FROM decide_situations LEFT JOIN model_answers ON subject_id = situation_id AND task = 'decide'
