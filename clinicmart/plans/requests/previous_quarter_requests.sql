-- uses: decoded_requests, real_patients
SELECT lower(rtrim(location)) AS location, lower(rtrim(team)) AS team, lower(rtrim(request_status)) AS request_status,
    DATE '2025-07-01' AS quarter_start, DATE '2025-09-30' AS quarter_end, count(*) AS requests
FROM decoded_requests
JOIN real_patients USING (patient_key)
WHERE recorded_at BETWEEN TIMESTAMP '2025-07-01' AND TIMESTAMP '2025-09-30'
GROUP BY 1, 2, 3
