-- uses: list_entries, return_care_coding
SELECT
    CASE
        WHEN (activity_date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31') IS NOT TRUE THEN 'period'
        WHEN attended.code_id IS NULL THEN 'status'
        WHEN site.mapped IS NULL OR lower(rtrim(site.mapped)) = 'external' THEN 'site'
        WHEN source_type IS NULL OR lower(rtrim(source_type)) = 'medication' THEN 'source'
        WHEN monitoring_contract IS NULL OR contract.code_id IS NOT NULL THEN 'contract'
        WHEN care_code IS NULL THEN 'uncoded'
        WHEN rtrim(care_code) = '00' THEN 'not_reportable'
        WHEN patient_id IS NULL OR patient.code_id IS NOT NULL THEN 'patient'
        WHEN site_code IS NULL OR clinic.code_id IS NOT NULL THEN 'clinic'
        ELSE 'included'
    END AS reason,
    lower(rtrim(service_name)) AS service_name, count(*) AS activities, sum(total_fee)::DECIMAL(28, 4) AS total_fee
FROM (SELECT DISTINCT * FROM patient_activity)
LEFT JOIN return_care_coding USING (unique_id)
LEFT JOIN list_entries attended
    ON attended.list_name = 'attended_status' AND attended.folded = lower(rtrim(appointment_status))
LEFT JOIN list_entries site ON site.list_name = 'hospital' AND site.folded = lower(rtrim(hospital))
LEFT JOIN list_entries contract
    ON contract.list_name = 'excluded_contract' AND contract.folded = lower(rtrim(monitoring_contract))
LEFT JOIN list_entries patient ON patient.list_name = 'excluded_patient' AND patient.folded = lower(rtrim(patient_id))
LEFT JOIN list_entries clinic ON clinic.list_name = 'closed_clinic' AND clinic.folded = lower(rtrim(site_code))
GROUP BY 1, 2
