-- uses: newest_extracts
SELECT DISTINCT unique_id, extract_id, a.age_at_activity AS old_age, x.age_at_activity AS new_age,
    a.dob AS old_dob, x.dob AS new_dob
FROM patient_activity a
JOIN newest_extracts x USING (unique_id)
WHERE old_age IS DISTINCT FROM new_age OR old_dob IS DISTINCT FROM new_dob
