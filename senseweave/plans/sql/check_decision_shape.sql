-- uses: field_faults
SELECT reply_id, fault AS error FROM field_faults WHERE task = 'decide' AND doc IS NOT NULL
