-- uses: decoded_requests, real_patients, patient_numbers
SELECT request_id, patient_id AS client_id, q.referral_id, strftime(referred_at, '%Y-%m-%d') AS referral_date,
    team, location, request_type, request_reason, request_status, recorded_at, recorded_at::DATE AS request_date,
    staff_forename || ' ' || staff_surname AS recorded_by, replace(comments, chr(10), '|') AS comments,
    label AS service, contract_name
FROM decoded_requests q
JOIN real_patients USING (patient_key)
LEFT JOIN patient_numbers USING (patient_key)
LEFT JOIN referrals r ON r.referral_id = q.referral_id
LEFT JOIN (SELECT referral_id, unnest(contracts) AS contract_name FROM referrals) c ON c.referral_id = q.referral_id
LEFT JOIN lookup_codes ON code_id = service_code
WHERE recorded_at >= TIMESTAMP '2025-06-02'
    AND lower(rtrim(location)) = 'helpline' AND lower(rtrim(team)) = 'centre operations'
    AND contains(lower(request_type), 'lead') AND lower(rtrim(request_reason)) = 'please listen to recording'
