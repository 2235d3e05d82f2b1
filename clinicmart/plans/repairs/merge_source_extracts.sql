-- uses: newest_extracts
SELECT DISTINCT unique_id, a.patient_id, a.hospital, x.age_at_activity, x.dob,
    if(a.age_at_activity IS DISTINCT FROM x.age_at_activity OR a.dob IS DISTINCT FROM x.dob, 'updated', 'unchanged')
        AS merge_action
FROM patient_activity a JOIN newest_extracts x USING (unique_id)
UNION ALL
SELECT unique_id, patient_id, hospital, age_at_activity, dob, 'inserted'
FROM newest_extracts ANTI JOIN patient_activity USING (unique_id)
UNION ALL
SELECT DISTINCT unique_id, patient_id, hospital, age_at_activity, dob, 'unchanged'
FROM patient_activity ANTI JOIN newest_extracts USING (unique_id)
