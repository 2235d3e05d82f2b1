SELECT DISTINCT ON (lower(rtrim(a.patient_id)))
    lower(rtrim(a.patient_id)) AS patient_id, unique_id, activity_date, activity
FROM patient_activity a
ORDER BY activity_date NULLS FIRST, unique_id
