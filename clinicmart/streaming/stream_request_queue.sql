-- uses: decoded_requests, real_patients
SELECT request_id, location, team, request_type, request_reason, recorded_at
FROM decoded_requests
JOIN real_patients USING (patient_key)
WHERE lower(rtrim(request_status)) IN ('open', 'in progress')
