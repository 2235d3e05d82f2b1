-- uses: list_entries, return_contact_coding, return_care_coding, initial_contacts
SELECT DISTINCT 'ZZ9' AS organisation_id,
    if(moved.code_id IS NULL, clinic_id, moved.mapped) AS clinic_id,
    c.patient_id,
    if(gender = '1' AND (k.main_method IS NOT NULL OR conflict.code_id IS NOT NULL), 'X', gender) AS gender,
    age, c.ethnicity, c.lsoa, c.local_authority, gp_practice, attendance_date,
    if(unique_id IN (SELECT unique_id FROM initial_contacts), 'Y', 'N') AS initial_contact,
    consultation_medium, location_type,
    if(k.main_method IS NULL, '', coalesce(k.method_status, '')) AS method_status,
    coalesce(k.main_method, '') AS main_method,
    '' AS other_method_1, '' AS other_method_2, '' AS post_coital_1, '' AS post_coital_2,
    care_code AS care_activity_1, '' AS care_activity_2, '' AS care_activity_3,
    '' AS care_activity_4, '' AS care_activity_5, '' AS care_activity_6
FROM return_contact_coding c
JOIN return_care_coding k USING (unique_id)
JOIN patient_activity USING (unique_id)
LEFT JOIN list_entries moved ON moved.list_name = 'clinic_move' AND moved.folded = lower(rtrim(clinic_id))
LEFT JOIN list_entries conflict ON conflict.list_name = 'conflict_code' AND conflict.folded = lower(rtrim(care_code))
WHERE rtrim(care_code) <> '00'
    AND monitoring_contract IS NOT NULL AND c.patient_id IS NOT NULL AND c.clinic_id IS NOT NULL
    AND lower(rtrim(monitoring_contract)) NOT IN (SELECT folded FROM list_entries WHERE list_name = 'excluded_contract')
    AND lower(rtrim(c.patient_id)) NOT IN (SELECT folded FROM list_entries WHERE list_name = 'excluded_patient')
    AND lower(rtrim(c.clinic_id)) NOT IN (SELECT folded FROM list_entries WHERE list_name = 'closed_clinic')
